"""Detect credentials and classify them as live or examples based on owner and repository counts.

A real credential belongs to one owner and appears in few repositories. A value shared by many owners
comes from a tutorial or a vendored file. Candidates are compared by SHA-256, so no secret is shuffled,
stored or returned. Only DataFrame functions are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontally.llm.frames import join_summary, let, stored, select_texts, workspace


class Detector(NamedTuple):
    """A regex rule for one kind of secret. ``group`` captures the value; values below ``min_length`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
)

# Broader patterns that rely on the verdict to separate credentials from false positives.
OWNERSHIP_DETECTORS = (
    Detector(
        "prefixed",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|ASIA)[A-Za-z0-9_-]{16,}",
    ),
    Detector("bearer", r"Bearer\x20+([A-Za-z0-9+/_.~=-]{16,})", 1),
    Detector("url", r"://[^\s:/@]*+:([^\s/@]{8,}+)@", 1),
    Detector("private_key", r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{32,}+)-----END", 1),
    # Catch keys from unknown vendors: long alphanumeric strings with a digit and an uppercase letter.
    Detector(
        "random",
        r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[a-z0-9]*+[A-Z])[A-Za-z0-9]{32,}+",
    ),
)

_DETECTORS = BASE_DETECTORS + OWNERSHIP_DETECTORS
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|changeme|placeholder|dummy|redacted|password|your[_.-]|xxxx"
)
_MIN_DISTINCT_CHARACTERS = 5


def scan_secrets(
    docs: DataFrame,
    *,
    owner: Column,
    repository: Column,
    max_owners: int = 1,
    max_repositories: int = 50,
    merge_copies: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, with findings sorted by start offset, then by detector.

    A finding has the ``start`` and exclusive ``end`` of its match in code points, its ``kind``, the SHA-256
    ``digest`` of its value, the counts of distinct ``owners`` and ``repositories`` with that value
    anywhere in the corpus, and a ``verdict``:

    - ``placeholder`` if the value contains a placeholder keyword or has too few distinct characters;
    - ``example`` if its counts exceed ``max_owners`` or ``max_repositories``;
    - ``live`` otherwise.

    Every match is returned regardless of verdict. With ``merge_copies``, rows with identical text count only
    toward their minimum (owner, repository), so mirroring a document does not mark its credentials as examples.

    Matches of the same kind are leftmost and non-overlapping. Null text has no findings. All null owners
    count as one, as do an owner's null repositories, and duplicate rows get identical results.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    candidates = F.concat(
        *(
            _find_matches(F.col("text"), rank, detector)
            for rank, detector in enumerate(_DETECTORS)
        )
    )
    holder = F.struct(owner.alias("owner"), repository.alias("repository")).alias(
        "holder"
    )
    with workspace(docs.sparkSession, "secrets") as persist_result:
        text_hash = F.xxhash64("text").alias("text_hash")
        scanned = select_texts(docs, holder).select(
            "doc_id", "holder", text_hash, candidates.alias("candidates")
        )
        scanned = stored(
            scanned.withColumn("number", F.monotonically_increasing_id()), "candidates"
        )
        spans = scanned.select("number", "holder", "text_hash", F.inline("candidates"))
        occurrences = (
            spans.groupBy("digest", "text_hash").agg(F.min("holder").alias("holder"))
            if merge_copies
            else spans
        )

        is_widespread = (F.col("owners") > max_owners) | (
            F.col("repositories") > max_repositories
        )
        verdict = (
            F.when(F.col("is_placeholder"), "placeholder")
            .when(is_widespread, "example")
            .otherwise("live")
        )
        classified = join_summary(
            spans, _count_owners_and_repositories(occurrences), "digest"
        ).withColumn("verdict", verdict)

        finding = F.struct(
            "start", "end", "kind", "digest", "owners", "repositories", "verdict"
        ).alias("finding")
        sorted_findings = F.sort_array(
            F.collect_list(F.struct("start", "rank", finding))
        )["finding"]
        findings_by_row = scanned.join(
            classified.groupBy("number").agg(sorted_findings.alias("findings")),
            "number",
            "left",
        )
        return persist_result(
            findings_by_row.select(
                "doc_id", F.coalesce("findings", F.array()).alias("findings")
            )
        )


def _count_owners_and_repositories(spans: DataFrame) -> DataFrame:
    """Return exact owner and repository counts per digest. Each step aggregates before it shuffles."""
    repo_counts = (
        spans.select("digest", "holder")
        .distinct()
        .groupBy("digest", "holder.owner")
        .count()
    )
    return repo_counts.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def _find_matches(text: Column, rank: int, detector: Detector) -> Column:
    """Return a detector's matches. Spark exposes no offsets, so they are computed from match and gap lengths."""
    pattern = F.lit(detector.pattern)

    def build_candidate(match: Column, value: Column, end: Column) -> Column:
        has_few_distinct_chars = (
            F.size(F.array_distinct(F.split(value, ""))) < _MIN_DISTINCT_CHARACTERS
        )
        fields = {
            "start": end - F.length(match),
            "end": end,
            "rank": F.lit(rank),
            "kind": F.lit(detector.kind),
            "digest": F.sha2(value, 256),
            "is_placeholder": value.rlike(_PLACEHOLDER_PATTERN)
            | has_few_distinct_chars,
        }
        candidate = F.struct(*(field.alias(name) for name, field in fields.items()))
        return F.when(F.length(value) >= detector.min_length, candidate)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        values = F.regexp_extract_all(text, pattern, detector.group)
        pairs = F.zip_with(matches, values, lambda match, value: F.array(match, value))
        candidates = F.array_compact(
            F.zip_with(
                pairs, ends, lambda pair, end: build_candidate(pair[0], pair[1], end)
            )
        )
        return F.when(F.size(matches) > 0, candidates).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array in O(log n) passes, doubling the stride on each pass."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            sums, lambda x, index: x + F.zeroifnull(F.get(sums, index - stride))
        )

    return let(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(F.size(array)))), array, scan_step
        ),
    )
