"""Synthetic training data to bootstrap the PII tagger until hand-labelled sentences from the corpus are available.

All names, numbers and secrets are randomly generated. Each value follows a cue phrase and is surrounded by filler
words. Hard negatives, such as titles, order numbers and checksums, outnumber the positive examples.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from remitlens.plans.literals import literal_table

SCHEMA = "text string, spans array<struct<kind: string, start: long, end: long>>"

_TITLES = ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.")

# Placeholders: # digit, ^ uppercase letter, {N} capitalized word, {w} lowercase word, {hex}/{key} long random string.
# Each entry is (kind, cue phrases, value templates). An empty cue phrase means the shape alone identifies the value.
_PII_TEMPLATES = (
    (
        "name",
        (
            *_TITLES,
            "Dear",
            "my name is",
            "Name:",
            "signed by",
            "Herr",
            "Frau",
            "Mme",
            "Sr.",
        ),
        ("{N} {N}", "{N} {N}", "{N} ^. {N}", "{N} {N}-{N}", "{N}"),
    ),
    (
        "address",
        ("lives at", "Address:", "ship to", "", ""),
        (
            "## {N} Street",
            "### {N} Avenue",
            "#### {N} Road",
            "# {N} {N} Lane",
            "### {N} Drive",
            "## {N} Boulevard",
        ),
    ),
    (
        "birth_date",
        ("born on", "born", "DOB:", "date of birth:"),
        ("##/##/19##", "19##-##-##", "##.##.19##"),
    ),
    ("id_number", ("SSN", "SSN:", "social security number", ""), ("###-##-####",)),
    (
        "id_number",
        ("passport", "passport number", "IBAN", "IBAN:"),
        ("^########", "^^####################"),
    ),
    (
        "phone",
        ("call", "Tel:", "phone", "Fax:", "", ""),
        ("(###) ###-####", "###-###-####", "###.###.####"),
    ),
    (
        "secret",
        (
            "token =",
            "TOKEN =",
            "token:",
            "api_key =",
            "API_KEY =",
            "secret =",
            "secret:",
            "Bearer",
            "access key",
        ),
        ("{hex}", "{hex}", "{key}"),
    ),
    (
        "secret",
        ("password:", "password =", "password is", "passwd:"),
        ("{w}##", "{N}####", "{N}#{w}", "{key}"),
    ),
    ("secret", ("",), ("api_key={hex}", "token={key}", "password={w}###")),
)

_NON_PII_TEMPLATES = (
    *(
        "{N} {N}",
        "{N} {N} {N}",
        "the {N} {N} {N},",
        "by {N} {N}",
        "is {N}",
        "to {N}",
        "on {N} {N}",
        "^^^ {N} {N}",
    ),
    *(
        "version #.#",
        "version #.",
        "#.#.#",
        "^^ ^^-^^ #.#.",
        "^^# #.#.",
        "(c) 20## {N} {N}",
        "in 19##",
        "## {N} {N}",
    ),
    *(
        "on ##/##/20##",
        "on 20##-##-##",
        "19##-20##",
        "###-####",
        "(###)",
        "(20##)",
        "#,###",
        "$##.##",
        "##%",
    ),
    *(
        "order ########",
        "number ^#######",
        "################",
        "##########",
        "###.###.##.###",
        "##.###.#.##",
    ),
    *(
        "#### #### #### ####",
        "#### {w}",
        "### {w} {w}",
        "## {w}",
        "#### from",
        "### of the",
        "+## ## #### ####",
    ),
    *(
        "commit {hex}",
        "checksum: {hex}",
        "sha1 = {hex}",
        "{w} = {w}",
        "{w} = ##",
        '{w} = "{w}"',
        "{w}.##@{w}#.{w}.{w}",
    ),
    *(
        "the token",
        "a secret",
        "the password is {w}",
        "name",
        "call",
        "phone",
        "born in {N}",
        "passport",
        "the street",
    ),
)

_FILLERS = "the of and to in a is that for it with as was on be at by this from de la le der die und en el que".split()
_NOISE_TOKENS = ("!!", "###", "***", "$$$", "%%%", "&&&", " |", ":")
_SYLLABLES = [
    consonant + vowel
    for consonant in ("", *"bcdfghklmnprstvwz", "th", "ch", "st")
    for vowel in "aeiouéü"
]


def generate_synthetic_examples(
    spark: SparkSession, rows: int = 3_600, seed: int = 0
) -> DataFrame:
    """Generate ``rows`` synthetic sentences with their PII ``spans``. Deterministic for a given ``seed``."""
    chance = random.Random(seed)
    return literal_table(
        spark,
        (
            (
                _generate_pii_example,
                _generate_uncued_example,
                _generate_non_pii_example,
            )[i % 3](chance)
            for i in range(rows)
        ),
        SCHEMA,
    )


def _generate_pii_example(chance: random.Random) -> dict:
    kind, phrases, templates = chance.choices(
        _PII_TEMPLATES, [len(phrases) + 3 for _, phrases, _ in _PII_TEMPLATES]
    )[0]
    text, start, end = _generate_sentence(
        chance,
        chance.choice(phrases),
        chance.choice(templates),
        quoted=kind == "secret",
    )
    return {"text": text, "spans": [{"kind": kind, "start": start, "end": end}]}


def _generate_uncued_example(chance: random.Random) -> dict:
    """Generate a negative example by replacing a required cue with same-shape words, so the model learns the cues."""

    def randomize_word(match: re.Match) -> str:
        apply_case = (
            str.upper
            if match[0].isupper()
            else str.capitalize if match[0].istitle() else str.lower
        )
        return (
            match[0]
            if match[0] in _FILLERS
            else apply_case(_generate_prose_word(chance))
        )

    kind, phrases, templates = chance.choice(
        [entry for entry in (_PII_TEMPLATES[0], *_PII_TEMPLATES) if "" not in entry[1]]
    )
    phrase = re.sub(r"\w+", randomize_word, chance.choice(phrases))
    return {
        "text": _generate_sentence(
            chance, phrase, chance.choice(templates), quoted=kind == "secret"
        )[0],
        "spans": [],
    }


def _generate_non_pii_example(chance: random.Random) -> dict:
    return {
        "text": _generate_sentence(
            chance, "", chance.choice(_NON_PII_TEMPLATES), quoted=False
        )[0],
        "spans": [],
    }


def _generate_sentence(
    chance: random.Random, phrase: str, template: str, quoted: bool
) -> tuple[str, int, int]:
    """Return a sentence containing ``phrase`` and a value from ``template``, plus the value's start and end offsets."""
    value = _fill_template(chance, template)
    quote = chance.choice(('"', '"', "'", "")) if quoted else ""
    prefix = " ".join([*_generate_filler(chance), *phrase.split(), quote])
    suffix_words = _generate_filler(chance)
    ending = chance.choice(
        ".,"
        if suffix_words and suffix_words[0][0].isupper()
        else ("", "", ",", ".", chance.choice(_NOISE_TOKENS))
    )
    return (
        " ".join([prefix + value + quote + ending, *suffix_words]),
        len(prefix),
        len(prefix) + len(value),
    )


def _generate_filler(chance: random.Random) -> list[str]:
    """Generate a few filler words, occasionally uppercase, title case, fragmented or noisy to mimic web text."""
    apply_case = chance.choices((str.lower, str.upper, str.capitalize), (12, 1, 1))[0]
    endings = chance.choices(
        (("",) * 10 + (",", "."), ("", ".", ".", ","), _NOISE_TOKENS), (7, 2, 1)
    )[0]
    words, starts_sentence = [], chance.random() < 0.3
    for _ in range(chance.randrange(8)):
        words.append(
            (str.capitalize if starts_sentence else apply_case)(
                _generate_prose_word(chance)
            )
            + chance.choice(endings)
        )
        starts_sentence = words[-1].endswith(".")
    return words


def _generate_prose_word(chance: random.Random) -> str:
    return chance.choice(_FILLERS) if chance.random() < 0.4 else _word(chance)


def _word(chance: random.Random) -> str:
    return "".join(chance.choices(_SYLLABLES, k=chance.randint(2, 5)))


def _fill_template(chance: random.Random, template: str) -> str:
    hex_string = "".join(
        chance.choices("0123456789abcdef", k=chance.choice((24, 32, 40, 64)))
    )
    generators = {
        "#": lambda: chance.choice(string.digits),
        "^": lambda: chance.choice(string.ascii_uppercase),
        "{N}": lambda: _word(chance).capitalize(),
        "{w}": lambda: _word(chance),
        "{hex}": lambda: hex_string.upper() if chance.random() < 0.2 else hex_string,
        "{key}": lambda: "".join(
            chance.choices(
                string.ascii_letters + string.digits, k=chance.randint(20, 44)
            )
        ),
    }
    for placeholder, generate in generators.items():
        while placeholder in template:
            template = template.replace(placeholder, generate(), 1)
    return template
