"""Detect credentials and distinguish leaks from examples by their frequency across owners.

A value published by many unrelated owners comes from documentation or a template. A random-looking
value that appears under only one or a few owners is probably live.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trayledger.llm.documents import map_texts, text_or_empty
from trayledger.operators.joins import join_lookup
from trayledger.storage.scratch import materialize

# Maps each kind to its regex and minimum value length. The secret value is the last capture group,
# or the whole match if there is none. Token prefixes are the ones documented by each service.
_RULES_BY_KIND = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 16),
    "hex": (r"[0-9a-f]{32,}", 32),
    "service": (
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]+",
        24,
    ),
    "url": (r"://[^\s:/@]+:([^\s:/@]+)@", 6),
    "private_key": (
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\s]*)-----END",
        40,
    ),
}
SECRET_KINDS = tuple(_RULES_BY_KIND)
_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in _RULES_BY_KIND.items()
}
_ANY_SECRET_PATTERN = "|".join(pattern for pattern, _ in _RULES_BY_KIND.values())
_PLACEHOLDER = re.compile(
    "example|sample|dummy|placeholder|change_?me|your_?|x{4}|12345", re.I
)
_MIN_ENTROPY_BITS_PER_CHAR = 2.5
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
            "value_end": pa.int64(),
            "value_sha256": pa.string(),
            "looks_random": pa.bool_(),
        }
    )
)


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    min_example_owners: int = 3,
    min_example_repos: int = 5,
) -> DataFrame:
    """Return the ``doc_id`` and ``findings`` of each input row, with findings sorted by start and kind.

    A finding has a ``kind``, the ``start`` and ``end`` code point offsets of the match and of its
    value, the value's digest, the number of distinct ``repositories`` and ``owners`` in the corpus
    with that value, and a ``verdict``: ``example`` if both counts reach their thresholds, otherwise
    ``live`` if it looks random, otherwise ``placeholder``. Raw values never leave the scanning task.

    Texts are scanned in full, and null or empty texts have no findings. Null owners count as one
    owner, and an owner's null repositories as one repository. Duplicate rows and null ids each get
    an output row without inflating the counts. Other columns are ignored, and empty input returns
    no rows.
    """
    candidates = map_texts(
        _scan, from_arrow_type(_CANDIDATES_TYPE).simpleString(), text_or_empty()
    )
    scanned_docs = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            repository.cast("string").alias("repository"),
            owner.cast("string").alias("owner"),
            candidates.alias("candidates"),
        )
    )
    matches = scanned_docs.select("row", "repository", "owner", F.inline("candidates"))
    value_counts = materialize(_count_owners_and_repositories(matches))
    is_example = (F.col("owners") >= min_example_owners) & (
        F.col("repositories") >= min_example_repos
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_random"), "live")
        .otherwise("placeholder")
    )
    finding = F.struct(
        *("kind", "start", "end", "value_start", "value_end", "value_sha256"),
        *("repositories", "owners", verdict.alias("verdict")),
    )
    sortable_finding = F.struct(
        "start",
        F.array_position(F.lit(list(SECRET_KINDS)), F.col("kind")),
        finding.alias("finding"),
    )
    findings_by_row = (
        join_lookup(matches, value_counts, ["value_sha256"], key_counts=value_counts)
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(sortable_finding)).finding.alias("findings"))
    )
    return scanned_docs.join(findings_by_row, "row", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _count_owners_and_repositories(matches: DataFrame) -> DataFrame:
    """Compute exact distinct counts per value in stages, so no task collects all of a value's rows."""
    occurrences = F.sum("count").alias("count")
    return (
        matches.groupBy("value_sha256", "owner", "repository")
        .count()
        .groupBy("value_sha256", "owner")
        .agg(occurrences, F.count("*").alias("repositories"))
        .groupBy("value_sha256")
        .agg(
            occurrences,
            F.sum("repositories").alias("repositories"),
            F.count("*").alias("owners"),
        )
    )


def _scan(texts: pa.Array) -> pa.Array:
    has_match = pc.match_substring_regex(texts, _ANY_SECRET_PATTERN).to_pylist()
    candidates = [
        list(_find_candidates(text.as_py())) if hit else []
        for text, hit in zip(texts, has_match)
    ]
    return pa.array(candidates, _CANDIDATES_TYPE)


def _find_candidates(text: str) -> Iterator[tuple]:
    for kind, (_, min_length) in _RULES_BY_KIND.items():
        pattern = _PATTERNS[kind]
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                # Normalize so that line breaks or a sentence-ending period don't change the digest.
                value = "".join(match[pattern.groups].split()).rstrip(".")
                digest = hashlib.sha256(value.encode()).hexdigest()
                yield kind, *match.span(), *match.span(
                    pattern.groups
                ), digest, _looks_random(value)


def _looks_random(value: str) -> bool:
    char_probs = [count / len(value) for count in Counter(value).values()]
    is_high_entropy = (
        -sum(p * math.log2(p) for p in char_probs) >= _MIN_ENTROPY_BITS_PER_CHAR
    )
    is_identifier = re.fullmatch(r"[a-z_.-]+|[A-Z]+(?:_[A-Z]+)+", value)
    return is_high_entropy and not is_identifier and not _PLACEHOLDER.search(value)
