"""Inject labeled billing errors into a copy of real claims to evaluate rules when no ground truth exists.

The injection functions return the full dataset in the raw schema, plus an ``injected_error`` column that
marks the targeted rows. All other rows are unchanged. Drop that column before running detection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlens.functions.columns import coalesce_zero, translate
from remitlens.functions.dates import days_after
from remitlens.functions.draws import DEFAULT_SEED, KeyedRandom
from remitlens.functions.ratios import share_margin
from remitlens.operators.rules import CAUSES, GENERIC_CODES, PRIMARY_CODES
from remitlens.operators.staging import Lookups, flag_unknown_keys
from remitlens.plans.checkpoints import materialize
from remitlens.plans.joins import join_skewed, join_sparse
from remitlens.plans.key_filter import KeyFilter
from remitlens.plans.ranking import with_random_position
from remitlens.plans.sizing import broadcast_if_small

ERROR_RATE = 0.12
# Fraction of duplicates with no original in the data, detectable only from the payer's reason code.
ORPHAN_RATE = 0.15
GENERIC_CODE_RATE = 0.20

# Inclusive ranges, in days.
DAYS_PAST_FILING_LIMIT = (5, 89)
DAYS_UNINSURED = (10, 119)
DAYS_UNTIL_RESUBMISSION = (1, 19)

# Columns that an injected duplicate copies from its source (donor) claim.
DONOR_COLUMNS = (
    "patient_id",
    "payer_id",
    "department_id",
    "cpt_code",
    "service_date",
    "billed_amount",
    "icd10_code",
    "modifier",
    "auth_number",
    "coverage_end_date",
)

_DUPLICATE_CAUSE = "duplicate_claim"


def generate_labels(
    claims: DataFrame, rate: float = ERROR_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Label every distinct claim id, assigning a random cause to an exact ``rate`` fraction (rounded down)."""
    _validate_fraction("rate", rate)
    rng = KeyedRandom(seed)
    ranked_ids = with_random_position(
        claims.select("claim_id").distinct(), rng.bits("pick"), "claim_id"
    )
    is_sampled = share_margin("position", "population", rate) <= 0
    return ranked_ids.select(
        "claim_id",
        F.when(is_sampled, rng.one_of("cause", F.lit(list(CAUSES)))).alias(
            "injected_error"
        ),
        is_sampled.alias("is_preventable"),
    )


def inject_claim_errors(
    claims: DataFrame, labels: DataFrame, lookups: Lookups, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject the labeled attribute error into each labeled claim whose keys exist in the lookup tables.

    ``claims`` must have one row per claim. A claim is left unchanged if the lookup tables contain no
    department, procedure or diagnosis that would produce its error.
    """
    rng = KeyedRandom(seed)
    targets = _filter_labels_by_cause(
        labels, [cause for cause in CAUSES if cause != _DUPLICATE_CAUSE]
    )
    labeled = flag_unknown_keys(join_sparse(claims, targets, "claim_id"), lookups)
    with_replacements = (
        _with_wrong_diagnosis(labeled, lookups, rng)
        .join(
            broadcast_if_small(lookups.payers.select("payer_id", "filing_limit_days")),
            "payer_id",
            "left",
        )
        .withColumns(
            {
                "injected_error": F.when(F.col("is_staged"), F.col("injected_error")),
                "strict_department": rng.one_of(
                    "department", _departments_requiring_auth(lookups)
                ),
                "strict_procedure": rng.one_of(
                    "procedure", _procedures_requiring_modifier(lookups)
                ),
            }
        )
    )

    error = F.col("injected_error")
    no_auth = (error == "missing_auth") & F.isnotnull("strict_department")
    no_modifier = (error == "missing_modifier") & F.isnotnull("strict_procedure")
    wrong_diagnosis = (error == "invalid_dx_pair") & F.isnotnull("wrong_diagnosis")
    lag_days = F.col("filing_limit_days") + rng.between("late", *DAYS_PAST_FILING_LIMIT)
    days_uninsured = rng.between("uninsured", *DAYS_UNINSURED)
    # The replacement procedure needs a valid diagnosis, or the claim would have a second, unlabeled error.
    valid_diagnosis = rng.one_of(
        "fitting diagnosis", F.col("strict_procedure.diagnoses")
    )
    updates = {
        "department_id": F.when(no_auth, F.col("strict_department")),
        "auth_number": F.when(no_auth, None),
        "cpt_code": F.when(no_modifier, F.col("strict_procedure.cpt_code")),
        "modifier": F.when(no_modifier, None),
        "icd10_code": F.when(no_modifier, valid_diagnosis).when(
            wrong_diagnosis, F.col("wrong_diagnosis")
        ),
        "submission_date": F.when(
            error == "timely_filing", days_after("service_date", lag_days)
        ),
        "coverage_end_date": F.when(
            error == "coverage_termed", days_after("service_date", -days_uninsured)
        ),
    }
    return _apply_column_updates(with_replacements, updates).select(
        *claims.columns, "injected_error"
    )


def inject_duplicate_claims(
    claims: DataFrame,
    labels: DataFrame,
    orphan_rate: float = ORPHAN_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rewrite each claim labeled as a duplicate into a resubmission of a random donor claim (``donor_claim_id``).

    ``claims`` must have one row per claim. Donors are submitted claims without a preventable label, so no
    other injected error affects them. Orphan duplicates are left unchanged.
    """
    _validate_fraction("orphan_rate", orphan_rate)
    rng = KeyedRandom(seed)
    eligible = claims.filter("submission_date IS NOT NULL").join(
        labels.filter("is_preventable"), "claim_id", "left_anti"
    )
    donor_ids = eligible.select("claim_id")
    ranked_ids = with_random_position(donor_ids, rng.bits("lineup"), "claim_id")
    targets = _filter_labels_by_cause(labels, [_DUPLICATE_CAUSE])

    # Rank and sample ids only, then join the remaining columns for the few selected donors.
    sampled = (
        targets.filter(~rng.chance("orphan", orphan_rate))
        .withColumn("donors", donor_ids.agg(F.count("*")).scalar())
        .select("claim_id", (rng.below("donor", F.col("donors")) + 1).alias("position"))
    )
    paired = join_skewed(
        sampled,
        ranked_ids.select("position", F.col("claim_id").alias("donor_claim_id")),
        "position",
    )
    values = claims.select(
        F.col("claim_id").alias("donor_claim_id"),
        F.struct(*DONOR_COLUMNS, "submission_date").alias("donor"),
    )
    donors = materialize(paired.drop("position"))
    donor_values = join_skewed(
        donors,
        KeyFilter.of(donors, ["donor_claim_id"]).passed(values),
        "donor_claim_id",
    )

    has_donor = F.isnotnull("donor_claim_id")
    resubmission_date = days_after(
        "donor.submission_date", rng.between("resubmission", *DAYS_UNTIL_RESUBMISSION)
    )
    updates = {
        name: F.when(has_donor, F.col(f"donor.{name}")) for name in DONOR_COLUMNS
    }
    updates["submission_date"] = F.when(has_donor, resubmission_date)
    labeled = join_sparse(
        claims, materialize(targets.join(donor_values, "claim_id", "left")), "claim_id"
    )
    return _apply_column_updates(labeled, updates).select(
        *claims.columns, "injected_error", "donor_claim_id"
    )


def inject_remit_denials(
    remits: DataFrame,
    labels: DataFrame,
    generic_rate: float = GENERIC_CODE_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Convert every remit of a labeled claim to an unpaid denial with a cause-specific or generic reason code."""
    _validate_fraction("generic_rate", generic_rate)
    is_generic = KeyedRandom(seed).chance("generic code", generic_rate)
    code = F.when(is_generic, translate("injected_error", GENERIC_CODES))
    targets = _filter_labels_by_cause(labels, CAUSES).withColumn(
        "code", code.otherwise(translate("injected_error", PRIMARY_CODES))
    )
    is_denied = F.isnotnull("injected_error")
    updates = {
        "carc_code": F.when(is_denied, F.col("code")),
        "denial_flag": F.when(is_denied, True),
        "paid_amount": F.when(is_denied, 0.0),
        "adjustment_amount": F.when(is_denied, F.col("billed_amount")),
    }
    labeled = join_sparse(remits, targets, "claim_id")
    return _apply_column_updates(labeled, updates).select(
        *remits.columns, "injected_error"
    )


def _validate_fraction(name: str, value: float) -> None:
    if not 0 <= value <= 1:
        raise ValueError(f"{name} is a share from 0 to 1, not {value}")


def _filter_labels_by_cause(labels: DataFrame, causes) -> DataFrame:
    filtered = labels.filter(
        F.col("is_preventable") & F.col("injected_error").isin(*causes)
    )
    return filtered.select("claim_id", "injected_error")


def _apply_column_updates(df: DataFrame, updates: dict[str, Column]) -> DataFrame:
    """Apply ``when`` expressions that have no ``otherwise``, keeping the existing value if no branch matches."""
    return df.withColumns(
        {name: update.otherwise(F.col(name)) for name, update in updates.items()}
    )


def _collect_sorted(column: Column | str) -> Column:
    """Collect the distinct values of a lookup column into an array, sorted for determinism."""
    return F.sort_array(F.collect_set(column))


def _departments_requiring_auth(lookups: Lookups) -> Column:
    return (
        lookups.departments.filter("auth_required")
        .agg(_collect_sorted("department_id"))
        .scalar()
    )


def _procedures_requiring_modifier(lookups: Lookups) -> Column:
    """Return the procedures that require a modifier and allow at least one diagnosis, with their ``diagnoses``."""
    pairs = lookups.dx_pairs.join(
        lookups.procedures.filter("modifier_required"), "cpt_code", "left_semi"
    )
    procedures = pairs.groupBy("cpt_code").agg(
        _collect_sorted("icd10_code").alias("diagnoses")
    )
    return procedures.agg(_collect_sorted(F.struct("cpt_code", "diagnoses"))).scalar()


def _with_wrong_diagnosis(
    claims: DataFrame, lookups: Lookups, rng: KeyedRandom
) -> DataFrame:
    """Add ``wrong_diagnosis``: a random diagnosis valid for another procedure but not the claim's, or null.

    Listing invalid diagnoses per procedure would take O(procedures * diagnoses) entries. Instead, sample an
    index among the invalid ones and map it into the full diagnosis list by skipping the valid indices.
    """
    all_diagnoses = lookups.dx_pairs.agg(_collect_sorted("icd10_code")).scalar()
    valid_indices = (
        lookups.dx_pairs.withColumn(
            "place", F.array_position(all_diagnoses, F.col("icd10_code")) - 1
        )
        .groupBy("cpt_code")
        .agg(_collect_sorted("place").alias("taken"))
    )
    sampled_idx = rng.below(
        "wrong diagnosis",
        F.array_size(all_diagnoses) - coalesce_zero(F.array_size("taken")),
    )
    joined = join_skewed(
        claims, broadcast_if_small(valid_indices), "cpt_code", "left"
    ).withColumn("drawn", sampled_idx)
    shifted_idx = F.aggregate(
        "taken", "drawn", lambda idx, valid_idx: idx + (valid_idx <= idx).cast("long")
    )
    diagnosis = F.get(all_diagnoses, F.coalesce(shifted_idx, "drawn").cast("int"))
    return joined.withColumn(
        "wrong_diagnosis",
        F.when(F.col("injected_error") == "invalid_dx_pair", diagnosis),
    )
