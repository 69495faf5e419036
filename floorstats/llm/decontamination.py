"""Detect benchmark contamination in documents using only built-in Spark functions.

Items are detected even if their numbers, names or units were changed. Documents and items are
normalised into templates, in which each number, name and unit is replaced by a typed placeholder.
Sliding windows over both sets of templates are then joined on their hash. Matching windows with the
same offset between a document and an item form an alignment, whose slots must be substituted
consistently: "Ann gives Bob 3 pears, and Ann ..." may become "Eve gives Max 7 pears, and Eve ...",
but not "... and Max ...".

Only the item window hashes are broadcast, and they filter the document windows before the join, so
the full corpus is never shuffled. A single pass over the corpus handles items of all lengths.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.functions.columns import fill_nulls_with_zero
from floorstats.llm.corpus import (
    filter_by_keys,
    row_key,
    checkpoint_and_cleanup,
    text_or_empty,
    window_starts,
)
from floorstats.operators.lookups import join_lookup
from floorstats.sources.inputs import union_by_name

# Matches a word, a number with its separators, or a unit symbol. Everything else is ignored.
TOKEN = r"[\p{L}\p{M}]+|[0-9](?:[0-9.,]*[0-9])?|[%°$€£¥]"
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Unit symbols and abbreviations, followed by full unit names in the singular.
UNIT_SIGNS = (
    "% ° $ € £ ¥ mm cm km mg kg lb lbs oz ml mph kph usd eur gbp percent".split()
)
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre pint gallon
    second minute hour day week month year cent dollar euro yen peso rupee degree watt volt joule
""".split()
UNITS = [
    *UNIT_SIGNS,
    *UNIT_NAMES,
    *(f"{name}s" for name in UNIT_NAMES),
    "inches",
    "feet",
]

# Common words that are capitalised only at the start of a sentence, so are not treated as names.
SENTENCE_OPENERS = """
    after an and are as at before but by each every find for from given he her his how if in is it
    of on or she so suppose that the their then there these they this to was we what when where
    which while who why with you
""".split()

# Approximate limit on 8-byte window hashes per broadcast. Larger sets are split into blocks.
BROADCAST_WINDOWS = 2_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item to a document.

    Each window has ``window`` tokens; a shorter item forms a single window. A window with fewer
    than ``min_fixed`` non-placeholder tokens would match any list of numbers, so it must match
    verbatim. Items shorter than ``min_fixed`` tokens are skipped. The matched windows must cover
    at least ``min_tokens`` of an item's tokens, or a ``min_share`` fraction of them.
    """

    window: int = 8
    min_fixed: int = 3
    min_tokens: int = 13
    min_share: float = 0.6


def template_token(token: Column) -> Column:
    """Return the placeholder for a number, name or unit, or else the lowercased token."""
    lower = F.lower(token)
    is_name = (
        (lower != token) & ~lower.isin(SENTENCE_OPENERS) & token.rlike(r"^\p{Lu}\p{Ll}")
    )
    return (
        F.when(F.ascii(token).between(ord("0"), ord("9")), NUMBER)
        .when(
            lower.isin(NUMBER_WORDS + UNITS),
            F.when(lower.isin(UNITS), UNIT).otherwise(NUMBER),
        )
        .when(is_name, NAME)
        .otherwise(lower)
    )


def _with_templates(
    rows: DataFrame, text: Column, *passthrough_cols: Column | str
) -> DataFrame:
    tokens = F.regexp_extract_all(text, F.lit(TOKEN), 0)
    return rows.select(*passthrough_cols, tokens.alias("tokens")).withColumn(
        "template", F.transform("tokens", template_token)
    )


def _is_slot(kind: Column) -> Column:
    return kind.startswith("<")


def _windows(templates: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode each text into sliding windows of ``width`` tokens, one row per ``start``.

    Each row has the window's tokens, template and hash (``window``). Windows with too few
    non-placeholder tokens are hashed by their tokens, and all others by their template. The arrays
    are sliced to the window because Spark may buffer all windows of a text at once.
    """
    start = F.col("start")
    width = F.col("width")
    template = F.col("template")
    exploded = templates.withColumn("start", F.explode(window_starts(template, width)))
    kinds = [
        F.when(width > offset, template[start + offset])
        for offset in range(config.window)
    ]
    slices = {name: F.slice(name, start + 1, width) for name in ("tokens", "template")}
    n_fixed = sum(F.when(~_is_slot(kind), 1).otherwise(0) for kind in kinds)
    verbatim_hash = F.xxhash64(F.lower(F.concat_ws(" ", slices["tokens"])))
    window_hash = F.when(n_fixed >= config.min_fixed, F.xxhash64(*kinds)).otherwise(
        verbatim_hash
    )
    return exploded.withColumns({"window": window_hash, **slices})


def _lowered_tokens() -> Column:
    return F.transform("tokens", lambda token: F.lower(token))


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build the windows to search for from each item's original and lowercased text."""
    variants = F.array_distinct(F.array(text_or_empty(), F.lower(text_or_empty())))
    items = benchmark.select("item_id", F.explode(variants).alias("text")).distinct()
    templates = _with_templates(
        items, F.col("text"), "item_id", F.xxhash64("text").alias("form")
    )
    n_tokens = F.size("tokens")
    eligible_items = templates.filter(n_tokens >= config.min_fixed).withColumns(
        {"item_tokens": n_tokens, "width": F.least(n_tokens, F.lit(config.window))}
    )
    windows = _windows(eligible_items, config).select(
        "window",
        "item_id",
        "form",
        "width",
        "item_tokens",
        F.col("start").alias("item_start"),
        F.col("template").alias("kind"),
        _lowered_tokens().alias("was"),
    )
    return checkpoint_and_cleanup(windows)


def _hash_blocks(item_windows: DataFrame) -> list[DataFrame]:
    """Split the distinct item window hashes into blocks of up to about ``BROADCAST_WINDOWS``."""
    hashes = item_windows.select("window").distinct()
    n_blocks = math.ceil(hashes.count() / BROADCAST_WINDOWS) or 1
    # Checkpoint, or Spark would push a block's filter to the documents and hash each window twice.
    return [
        checkpoint_and_cleanup(hashes.filter(F.pmod("window", F.lit(n_blocks)) == i))
        for i in range(n_blocks)
    ]


def _candidate_windows(
    docs: DataFrame, item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return document windows whose hash matches an item window, for every item window width."""
    widths = sorted(
        row.width for row in item_windows.select("width").distinct().collect()
    )
    templates = _with_templates(docs, text_or_empty(), row_key().alias("row"))
    with_widths = templates.withColumn(
        "width", F.explode(F.lit(widths or [config.window]))
    )
    windows = _windows(with_widths, config).select("window", "row", "start", "tokens")
    blocks = map(F.broadcast, _hash_blocks(item_windows))
    return checkpoint_and_cleanup(
        union_by_name(*(windows.join(block, "window", "semi") for block in blocks))
    )


def _matching_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document and item windows on their hash, keeping the slot values from both sides.

    Duplicate passages compress so well that file size is not a safe estimate of broadcast size. A
    sort-merge join is used instead, and adaptive query execution handles skew from common windows.
    """
    aligned_tokens = F.arrays_zip("kind", "was", _lowered_tokens().alias("now"))
    return doc_windows.join(item_windows.hint("merge"), "window").select(
        "row",
        "item_id",
        "form",
        "item_tokens",
        (F.col("start") - F.col("item_start")).alias("shift"),
        F.sequence("item_start", F.col("item_start") + F.col("width") - 1).alias(
            "positions"
        ),
        F.filter(aligned_tokens, lambda token: _is_slot(token["kind"])).alias("slots"),
        (_lowered_tokens() == F.col("was")).alias("is_verbatim"),
    )


def _is_consistent(slots: Column) -> Column:
    """Check that each original value has one replacement and that distinct names stay distinct."""

    def is_unique_by(entries: Column, field: str) -> Column:
        return F.size(F.array_distinct(entries[field])) == F.size(entries)

    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    return is_unique_by(slots, "was") & is_unique_by(name_slots, "now")


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _count_covered_tokens(windows: DataFrame, match: Sequence[str]) -> DataFrame:
    """Count the item tokens matched in each document, both in total and verbatim."""
    # The collected sets are bounded: an alignment has at most as many windows as its item.
    alignments = windows.groupBy(*match, "form", "shift").agg(
        _collect_array_union(F.col("slots")).alias("slots"),
        _collect_array_union(F.col("positions")).alias("aligned"),
        _collect_array_union(F.when(F.col("is_verbatim"), F.col("positions"))).alias(
            "verbatim"
        ),
    )
    positions = F.when(_is_consistent(F.col("slots")), F.col("aligned")).otherwise(
        F.col("verbatim")
    )
    tokens = alignments.select(
        *match, "verbatim", F.explode(positions).alias("position")
    )
    return (
        tokens.groupBy(*match, "position")
        .agg(F.max(F.array_contains("verbatim", F.col("position"))).alias("verbatim"))
        .groupBy(*match)
        .agg(
            F.count("*").alias("matched_tokens"),
            F.count_if("verbatim").alias("verbatim_tokens"),
        )
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    item_windows = _item_windows(benchmark, config)
    windows = _matching_windows(
        _candidate_windows(docs, item_windows, config), item_windows
    )
    coverage = _count_covered_tokens(windows, ["row", "item_id", "item_tokens"])
    threshold = F.least(
        F.lit(config.min_tokens), F.col("item_tokens") * config.min_share
    )
    return coverage.filter(F.col("matched_tokens") >= threshold)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document-item match, with ``doc_id``, ``item_id`` and token counts.

    Of the item's ``item_tokens``, ``matched_tokens`` are matched in the document and
    ``verbatim_tokens`` are matched verbatim. Fewer verbatim than matched tokens indicates a
    re-parameterised copy. Case and punctuation are ignored. Null and empty texts never match, texts
    are not truncated, duplicate rows in either input count once, and null ids are preserved. Other
    columns are ignored. The result is empty if either input is empty.
    """
    count_cols = ("item_tokens", "matched_tokens", "verbatim_tokens")
    return _match_benchmark_items(docs, benchmark, config).select(
        "row.doc_id", "item_id", *count_cols
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Aggregate the ``find_contamination`` matches for every input row, including duplicates.

    Returns ``doc_id``, ``contaminated``, ``n_items``, ``n_reparameterised`` and ``matched_tokens``.
    """
    aggregations = {
        "n_items": F.count("*"),
        "n_reparameterised": F.count_if(
            F.col("verbatim_tokens") < F.col("matched_tokens")
        ),
        "matched_tokens": F.sum("matched_tokens"),
    }
    matches = _match_benchmark_items(docs, benchmark, config)
    per_row = matches.groupBy("row").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return join_lookup(docs.select(row_key().alias("row")), per_row, ["row"]).select(
        "row.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *fill_nulls_with_zero(aggregations),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows matched by ``find_contamination``, preserving the input schema."""
    return filter_by_keys(
        docs,
        row_key(),
        _match_benchmark_items(docs, benchmark, config).select("row"),
        "anti",
    )
