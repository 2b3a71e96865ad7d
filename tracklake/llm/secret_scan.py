"""Finding secrets through a trigram inverted index, with built-in functions only.

Each rule's pattern is turned into a Boolean query on trigrams. Intersecting the postings of those
trigrams gives the rule's candidates, and only they are verified with the pattern itself. A rule
without mandatory trigrams is verified on every text. The texts are never shuffled.

- A null text is an empty one and has no spans. Texts of any length are indexed and scanned whole.
- A row with a null `doc_id` cannot be in the index, so it is verified against every rule.
- Rows that share a `doc_id` share their postings, but each gets the spans of its own text.
- Columns other than `doc_id` and `text` are ignored, and an empty table gives an empty result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    length,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tracklake.llm.columns import bind_once, select_id_and_text, running_totals
from tracklake.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    trigram_query,
    trigrams_in,
)
from tracklake.sources.scratch import materialize

# The bound on the broadcast candidates: so many rows, each of 8 bytes a rule for 64 documents.
MAX_SLOTS = 2**20

_BLOCK_SHIFT = 6
_CHUNK_CHARS = 1024
_SPANS_TYPE = "array<struct<start:long, rule:int, end:long, kind:string>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java pattern that matches no empty text.

    Its leftmost matches that do not overlap are found first. Then those are dropped whose `group`
    is shorter than `min_length`. A span is the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Assigned credentials, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of widespread keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]{2,12} )?PRIVATE KEY-----"),
    SecretRule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_api_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "json_web_token",
        r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_password", r"://[^\s:@/]+:[^\s@/]+@"),
)


def trigram_postings(docs: DataFrame) -> DataFrame:
    """The inverted index of the lower-cased texts, as rows of `trigram, block, members`.

    A block is 64 consecutive ids, and `members` has a bit for each that holds the trigram. Store
    the index to scan a corpus more than once. If it is used as it is, the filter of a scan is
    pushed below the aggregate, so that only the postings it asks for are shuffled.
    """
    overlapping_chunks = lit(
        f"(?s)(?=(.{{3,{_CHUNK_CHARS + 2}}})).{{1,{_CHUNK_CHARS}}}"
    )
    chunks = explode_outer(regexp_extract_all(lower("text"), overlapping_chunks))
    trigrams = explode_outer(regexp_extract_all("chunk", lit("(?s)(?=(...)).")))
    return (
        select_id_and_text(docs)
        .where(col("doc_id").isNotNull())
        .select(
            _block_id().alias("block"),
            _doc_bitmask().alias("member"),
            chunks.alias("chunk"),
        )
        .select("block", "member", trigrams.alias("trigram"))
        .where(col("trigram").isNotNull())
        .groupBy("trigram", "block")
        .agg(bit_or("member").alias("members"))
    )


def candidate_bitmaps(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Per `block`, a column for each named query with the bits of the documents that meet it."""
    asked = sorted(set().union(*map(trigrams_in, queries.values())))
    lists = map_from_entries(collect_list(struct("trigram", "members")))
    blocks = (
        postings.where(col("trigram").isin(asked))
        .groupBy("block")
        .agg(lists.alias("lists"))
    )
    return blocks.select(
        "block", *(_query_bitmap(query).alias(name) for name, query in queries.items())
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
    max_slots: int = MAX_SLOTS,
) -> DataFrame:
    """For every row, its `doc_id` and its `spans` of `start, end, kind`.

    Positions count code points from 0, the end excluded. Spans are ordered by start, then by rule.
    `postings` is a stored index of these documents. If there are more blocks than `max_slots`,
    several share a slot, which adds candidates and loses none.
    """
    queries = {
        f"rule_{at}": trigram_query(rule.pattern) for at, rule in enumerate(rules)
    }
    indexed = {name: query for name, query in queries.items() if query != MATCH_ALL}
    rows = select_id_and_text(docs)
    if indexed:
        found = candidate_bitmaps(
            trigram_postings(docs) if postings is None else postings, indexed
        )
        slots = found.groupBy(pmod("block", lit(max_slots)).alias("slot"))
        slots = materialize(slots.agg(*(bit_or(name).alias(name) for name in indexed)))
        in_slot = pmod(_block_id(), lit(max_slots)) == col("slot")
        rows = rows.join(broadcast(slots), in_slot, "left")

    def verified(at: int, name: str) -> Column:
        spans = _match_spans(col("text"), rules[at], at)
        if name in indexed:
            is_candidate = col(name).bitwiseAND(_doc_bitmask()) != 0
            spans = when(is_candidate | col("doc_id").isNull(), spans)
        return coalesce(spans, array().cast(_SPANS_TYPE))

    ordered = sort_array(
        concat(*(verified(at, name) for at, name in enumerate(queries)))
    )
    spans = transform(ordered, lambda span: span.dropFields("rule"))
    return rows.select("doc_id", spans.alias("spans"))


def _block_id() -> Column:
    return shiftright("doc_id", _BLOCK_SHIFT)


def _doc_bitmask() -> Column:
    return expr(f"shiftleft(1L, int(pmod(doc_id, {2**_BLOCK_SHIFT})))")


def _query_bitmap(query: Query) -> Column:
    if isinstance(query, str):
        return coalesce(try_element_at("lists", lit(query)), lit(0))
    combine = Column.bitwiseAND if isinstance(query, AllOf) else Column.bitwiseOR
    return reduce(combine, map(_query_bitmap, query.parts))


def _match_spans(text: Column, rule: SecretRule, rule_no: int) -> Column:
    """A rule's spans, or null. The lengths of the matches and of the gaps give the positions."""

    def lengths(group: int) -> Column:
        matches = regexp_extract_all(text, lit(rule.pattern), group)
        return transform(matches, lambda match: length(match))

    def span(end: Column, size: Column) -> Column:
        fields = {
            "start": end - size,
            "rule": lit(rule_no),
            "end": end,
            "kind": lit(rule.kind),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def locate(sizes: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, F.size(sizes))
        ends = running_totals(
            zip_with(gaps, sizes, lambda gap, size: length(gap) + size)
        )
        long_enough = zip_with(
            zip_with(ends, sizes, span),
            lengths(rule.group) if rule.group else sizes,
            lambda found, size: when(size >= rule.min_length, found),
        )
        return when(F.size(sizes) > 0, array_compact(long_enough))

    return bind_once(lengths(0), locate)
