"""Detect credentials and use owner counts to distinguish live secrets from copied examples.

A key copied from documentation appears under many owners, while a leaked key appears under only one. Candidates are
counted by SHA-256 hash, so plaintext secrets are never shuffled or persisted. No Python code runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.intermediates import materialize
from tarnhouse.llm.texts import document_key, let, text_or_empty, join_details
from tarnhouse.operators.joins import salted_join


@dataclass(frozen=True)
class SecretKind:
    """A detection rule. Capture group `group` of `pattern` is the secret, which must also match the `valid` regex.

    A `base` kind is always reported. Other kinds are heuristics, reported only when the secret is classified as live.
    """

    name: str
    pattern: str
    group: int = 0
    valid: str = ""
    base: bool = False


SECRET_KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        valid="^.{6}",
        base=True,
    ),
    SecretKind("access", "AKIA[A-Z0-9]{16,}", base=True),
    SecretKind("hex", "[0-9a-f]{24,}", base=True),
    SecretKind(
        "prefixed",
        "(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    SecretKind("url", r"://[^\s:/@]++:([^\s/@]++)@", group=1, valid="^.{6}"),
    SecretKind(
        "random", "[A-Za-z0-9+/_-]{32,}", valid="^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"
    ),
)

_PLACEHOLDER = (
    "(?i)example|sample|dummy|changeme|placeholder|password|your_|xxxx|123456"
)
_MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    kinds: Sequence[SecretKind] = SECRET_KINDS,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Add a `secrets` array of findings, sorted by start offset and kind, each with a code point span and a `verdict`.

    A secret is an `example` if it looks like a placeholder, has at least `example_owners` owners, or has multiple
    owners and appears in at least `example_repositories` repositories in total. Otherwise it is `live` if it has one
    owner and `shared` if it has more. `owner` and `repository` name the columns that identify a document's source,
    where null counts as a distinct value. Duplicate rows are counted once, and null text produces no findings.
    """
    ownership_cols = F.col(owner).alias("owner"), F.col(repository).alias("repository")
    join_key = F.struct(document_key().alias("document"), *ownership_cols)
    candidates = materialize(_find_candidates(docs, join_key, kinds))
    with_counts = salted_join(
        candidates, _aggregate_ownership(candidates), ["secret_hash"], "left"
    )

    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_copied = (n_owners >= example_owners) | (
        (n_owners > 1) & (n_repositories >= example_repositories)
    )
    verdict = (
        F.when(is_copied | ~F.col("looks_live"), "example")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    reported = with_counts.withColumn("verdict", verdict).filter(
        "base OR verdict = 'live'"
    )

    finding = F.struct(
        "start",
        "order",
        "end",
        "kind",
        "base",
        "secret_hash",
        "n_owners",
        "n_repositories",
        "verdict",
    )
    secrets = F.transform(
        F.sort_array(F.collect_list(finding)), lambda item: item.dropFields("order")
    )
    by_document = reported.groupBy("key").agg(secrets.alias("secrets"))
    return join_details(docs, join_key, by_document).withColumn(
        "secrets", F.coalesce("secrets", F.array())
    )


def _find_candidates(
    docs: DataFrame, join_key: Column, kinds: Sequence[SecretKind]
) -> DataFrame:
    """Return one row per valid match. End offsets are a running sum of gap and match lengths per document and kind."""
    match_array = F.concat(
        *(
            _matches(text_or_empty(), kind, kind_index)
            for kind_index, kind in enumerate(kinds)
        )
    )
    matches = (
        docs.select(join_key.alias("key"), F.col("text"))
        .select("key", F.inline(match_array))
        .distinct()
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("key", "order").orderBy("number")
    )
    with_offsets = matches.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("length")
    )
    return with_offsets.filter("valid").drop("number", "gap", "length", "valid")


def _matches(text: Column, kind: SecretKind, kind_index: int) -> Column:
    def to_struct(match: Column, match_index: Column) -> Column:
        secret = match["secret"]
        has_enough_distinct_chars = (
            F.size(F.array_distinct(F.split(secret, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        return F.struct(
            F.lit(kind.name).alias("kind"),
            F.lit(kind_index).alias("order"),
            F.lit(kind.base).alias("base"),
            match_index.alias("number"),
            F.length(match["gap"]).alias("gap"),
            F.length(match["whole"]).alias("length"),
            secret.rlike(kind.valid).alias("valid"),
            F.sha2(secret, 256).alias("secret_hash"),
            (has_enough_distinct_chars & ~secret.rlike(_PLACEHOLDER)).alias(
                "looks_live"
            ),
        )

    def build_match_structs(matches: Column) -> Column:
        gaps = F.slice(F.split(text, kind.pattern), 1, F.size(matches))
        secrets = F.regexp_extract_all(text, F.lit(kind.pattern), kind.group)
        zipped = F.arrays_zip(gaps, matches, secrets).cast(
            "array<struct<gap: string, whole: string, secret: string>>"
        )
        return F.when(F.size(matches) > 0, F.transform(zipped, to_struct)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), build_match_structs)


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per secret, aggregating in stages to avoid skew from common secrets."""
    ownership = candidates.select(
        "secret_hash", "key.owner", "key.repository"
    ).distinct()
    by_owner = ownership.groupBy("secret_hash", "owner").count()
    return by_owner.groupBy("secret_hash").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
