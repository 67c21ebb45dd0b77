"""The warehouse models as lazy DataFrames over one set of inputs.

No warehouse is needed. A report built on one of these attributes is computed from the input files::

    models = DenialModels.read(Inputs(spark, "s3a://billing/input"))
    models.detected_leakage.groupBy("detected_cause").count().show()
"""

from functools import cached_property

from pyspark.sql import DataFrame

from remitlens.functions.dates import to_day
from remitlens.operators import detection, duplicates, facts, kpis, measures, staging
from remitlens.operators.rules import STANDARD_RULES, Rules
from remitlens.operators.staging import LOOKUP_TABLES, Lookups
from remitlens.plans.checkpoints import materialize
from remitlens.sources.inputs import Inputs


def read_lookups(inputs: Inputs) -> Lookups:
    """Read the payer, department and procedure lookup tables."""
    return Lookups.of(*inputs.read_all(*LOOKUP_TABLES))


class ClaimModels:
    """Models derived from claims alone, before payer adjudication."""

    def __init__(self, claims: DataFrame, lookups: Lookups):
        self.claims = claims
        self.lookups = lookups

    @classmethod
    def read(cls, inputs: Inputs) -> "ClaimModels":
        """Build the models from the claim and lookup files."""
        claims, *lookup_tables = inputs.read_all("raw_claims", *LOOKUP_TABLES)
        return cls(claims, Lookups.of(*lookup_tables))

    @cached_property
    def stg_claims(self) -> DataFrame:
        """Claim rows with valid foreign keys, enriched with lookup attributes."""
        return staging.stage_claims(self.claims, self.lookups)

    @cached_property
    def resubmissions(self) -> DataFrame:
        """The ids of claims that rebill a previously billed visit."""
        return duplicates.find_resubmitted_claims(self.stg_claims)

    @cached_property
    def claim_evidence(self) -> DataFrame:
        """Staged claims with all columns required by the rules. Resubmissions are computed on first access."""
        return detection.claim_evidence(
            self.stg_claims, self.lookups, self.resubmissions
        )


class DenialModels(ClaimModels):
    """Models derived from both claims and remits. Labels are never used as input."""

    def __init__(
        self,
        claims: DataFrame,
        remits: DataFrame,
        lookups: Lookups,
        reason_codes: DataFrame,
        rules: Rules = STANDARD_RULES,
    ):
        super().__init__(claims, lookups)
        self.remits = remits
        self.reasons = reason_codes
        self.rules = rules

    @classmethod
    def read(cls, inputs: Inputs, rules: Rules = STANDARD_RULES) -> "DenialModels":
        """Build the models from the claim, remit and lookup files."""
        tables = inputs.read_all("raw_claims", "raw_remits", "ref_carc", *LOOKUP_TABLES)
        claims, remits, reason_codes, *lookup_tables = tables
        return cls(claims, remits, Lookups.of(*lookup_tables), reason_codes, rules)

    @cached_property
    def stg_remits(self) -> DataFrame:
        """Remit rows with their reason code descriptions."""
        return staging.stage_remits(self.remits, self.reasons)

    @cached_property
    def _refusals(self) -> DataFrame:
        return materialize(
            self.remits.filter("denial_flag").select("claim_id", "denial_flag")
        )

    @cached_property
    def _possibly_denied(self) -> DataFrame:
        return facts.prefilter_denied_claims(self.claims, self._refusals)

    @cached_property
    def fct_denials(self) -> DataFrame:
        """Denials joined to their claims. Denied claim ids are computed on first access."""
        return facts.denial_facts(
            self._possibly_denied, self.remits, self.lookups, self.reasons
        )

    @cached_property
    def fct_leakage(self) -> DataFrame:
        """Denied dollars by payer, reason code and department."""
        return facts.summarize_leakage(self.fct_denials)

    @cached_property
    def mart_rcm_kpis(self) -> DataFrame:
        """Monthly revenue cycle KPIs."""
        return kpis.monthly_kpis(self.stg_claims, self.remits)

    @cached_property
    def denial_evidence(self) -> DataFrame:
        """Denials with all columns required by the rules.

        First access scans the claims twice: once for denied rows and once for other rows from the same visits.
        Very few unrelated rows are shuffled, and all downstream steps use two much smaller tables.
        """
        denied_claims = materialize(
            facts.join_denials_to_claims(self._possibly_denied, self.remits)
        )
        staged = staging.with_lookup_attributes(
            denied_claims.withColumn("service_date", to_day("service_date")),
            self.lookups,
        )
        duplicate_visits = materialize(
            duplicates.find_denied_duplicate_visits(self.stg_claims, staged)
        )
        resubmissions = duplicates.find_denied_resubmissions(
            staged, self._refusals, duplicate_visits
        )
        return detection.denial_evidence(
            denied_claims, resubmissions, self.lookups, self.reasons
        )

    @cached_property
    def classified(self) -> DataFrame:
        """All denials with their detected cause, which is null if no rule matches."""
        return detection.classify(self.denial_evidence, self.rules)

    @cached_property
    def detected_leakage(self) -> DataFrame:
        """Denials that match a rule."""
        return detection.flagged(self.classified)

    @cached_property
    def unclassified_denials(self) -> DataFrame:
        """Denials that match no rule."""
        return detection.unclassified(self.classified)

    @cached_property
    def fact_stack(self) -> DataFrame:
        """Denials and detections in the schema expected by the measures and the scorer."""
        return measures.facts_from_classified(self.classified)
