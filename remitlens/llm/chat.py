"""Format conversations as training text with a loss mask, and parse them back.

The chat template is ``<s>`` followed, for each turn, by ``<|role|>``, a newline, the text, ``</s>`` and a newline.
To prevent turn injection, control strings in the text are escaped with a backslash after their first character.
Those that already have backslashes there get one more, so escaping is reversible. All other text is unchanged.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from remitlens.llm.columns import sanitize_utf8
from remitlens.llm.reply_trees import DEFAULT_PART_TURNS, ReplyTrees

BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>"
END = "</s>"

# The chat template's markers, plus instruction markers that many tokenizers reserve.
CONTROL_STRINGS = (BEGIN, ROLE_OPEN, ROLE_CLOSE, END, "[INST]", "[/INST]")

_ESCAPE_POINTS = [
    (re.escape(control[0]), re.escape(control[1:])) for control in CONTROL_STRINGS
]
_NEEDS_ESCAPE = "|".join(rf"{first}(?=\\*{rest})" for first, rest in _ESCAPE_POINTS)
_ESCAPE = re.compile(
    "|".join(rf"\\(?<={first}\\)(?=\\*{rest})" for first, rest in _ESCAPE_POINTS)
)
_TURN = re.compile(
    f"{re.escape(ROLE_OPEN)}(.*?){re.escape(ROLE_CLOSE)}\n(.*?){re.escape(END)}\n",
    re.DOTALL,
)

_CONVERSATION_KEYS = ["conv_id", "branch"]
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``."""
    return F.regexp_replace(text, _NEEDS_ESCAPE, r"$0\\")


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPE.sub("", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation, or one of its parts, into ``(role, text)`` turns."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_reply_trees(
    trees: ReplyTrees,
    branches: int = 1,
    trained_role: str = "assistant",
    part_turns: int = DEFAULT_PART_TURNS,
) -> DataFrame:
    """Format each of the top ``branches`` paths of every tree as a conversation.

    Returns ``conv_id``, ``branch``, ``path_score``, ``part``, ``parts``, ``formatted`` and ``loss_spans``, the
    code point ranges in ``formatted`` that contain text from ``trained_role``. To bound row size, conversations
    longer than ``part_turns`` turns are split into parts, numbered from 0, that concatenate to the full
    conversation. Null roles and texts are treated as empty strings.
    """
    header = F.concat(
        F.when(F.col("position") == 0, BEGIN).otherwise(""),
        F.lit(ROLE_OPEN),
        escape(sanitize_utf8("role")),
        F.lit(ROLE_CLOSE + "\n"),
    )
    group_keys = [*_CONVERSATION_KEYS, "path_score", "part", "parts"]
    turns_df = trees.best_paths(branches, part_turns).withColumns(
        {
            "parts": F.ceil(F.col("n_turns") / part_turns),
            "header": header,
            "text": escape(sanitize_utf8("text")),
        }
    )
    rendered_turn = F.concat("header", "text", F.lit(END + "\n"))
    running_window = Window.partitionBy(*_CONVERSATION_KEYS, "part", "parts").orderBy(
        "position"
    )
    offsets_df = turns_df.withColumn(
        "end", F.sum(F.length(rendered_turn)).over(running_window) - len(END + "\n")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", rendered_turn.alias("turn")))
    )
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    return offsets_df.groupBy(*group_keys).agg(
        F.array_join(sorted_turns.turn, "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, span))).alias(
            "loss_spans"
        ),
    )


def audit_conversations(df: DataFrame) -> DataFrame:
    """Parse the output of :func:`format_reply_trees` to audit the text a trainer will receive.

    Returns per ``conv_id`` and ``branch``: ``n_turns``; ``turns_sha256`` over each turn's role, newline, text and
    newline; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and ``formatted_chars``.
    Multipart conversations are hashed incrementally in part order.
    """
    schema = StructType(
        [*df.select(*_CONVERSATION_KEYS).schema, *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row.as_py() for batch in batches for row in batch.to_struct_array())
        rows = (
            key + _compute_digests(group)
            for key, group in groupby(parts, itemgetter(*_CONVERSATION_KEYS))
        )
        while chunk := list(islice(rows, 1024)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    single_part_df = df.where("parts = 1")
    multipart_df = df.where("parts > 1")
    sorted_df = multipart_df.repartition(*_CONVERSATION_KEYS).sortWithinPartitions(
        *_CONVERSATION_KEYS, "part"
    )
    return single_part_df.mapInArrow(audit_partition, schema).union(
        sorted_df.mapInArrow(audit_partition, schema)
    )


def _compute_digests(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
