"""Remove near-duplicate lines using an exact set-similarity join in Spark SQL.

Each line is represented as a set of words, ordered from rare to frequent. Two sufficiently similar
sets must share a word among their first few (the prefix), so only prefixes are joined. Length,
position and bitmap filters then prune pairs that can't reach the threshold, and the remaining
candidates are verified on their words. Based on Xiao et al., "Efficient similarity joins for near
duplicate detection" (WWW 2008) and Sandes et al., "Bitmap filter" (2020).

One earlier match is enough to remove a line. Exact duplicates are therefore dropped before the
join, and a cluster of similar lines is resolved by comparing each with the cluster's first line
instead of comparing all pairs.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from saleslake.llm.columns import (
    ROW_KEY,
    keyed,
    let,
    restore_original_columns,
    split_on_whitespace,
)
from saleslake.operators.versions import first_n_per_key
from saleslake.sources.scratch import Intermediates, materialize, cleanup_shuffle_files

# A word's key is its frequency level followed by its hash. The level increases by this much each
# time the frequency doubles.
_LEVELS_PER_DOUBLING = 4
_HASH_BITS = 32

# Files of hashed lines per counting task, provided there are enough tasks to use all cores.
_FILES_PER_TASK = 16

# Longer lines get a second bitmap, covering the half of their words with a negative hash.
_ONE_BITMAP_WORDS = 64

# Keys below this value belong to words that occur in only one line.
_FIRST_SHARED_KEY = _LEVELS_PER_DOUBLING + 1 << _HASH_BITS

# Keys at or above this value belong to words in over 8,000 lines, which can cause data skew.
_FIRST_HOT_KEY = 13 * _LEVELS_PER_DOUBLING << _HASH_BITS


def deduplicate_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_bits: int = 21
) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least ``threshold``.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_lines``, and
    the zero-based indices in ``removed_lines``. Lines are split on line feeds and ordered by
    ``doc_id``, then line number. The earlier line may be in the same document, and may itself be
    removed.

    Blank lines are kept, and null text stays null with zero lines. Null ids sort last, and ties on
    id are broken by text hash. Duplicate rows are treated as one document and get the same result.
    Other columns are ignored.

    Word frequencies are counted over distinct lines in ``2 ** rarity_bits`` hash buckets, each
    using one byte per task. More buckets improve pruning but never change the result.
    """
    rows = _with_removed_lines(docs, threshold, rarity_bits)
    has_text = col("doc.text").isNotNull()
    return rows.select(
        "doc.doc_id",
        when(has_text, _remaining_text()).alias("text"),
        when(has_text, col("n_lines")).otherwise(0).cast("long").alias("n_lines"),
        col("removed").alias("removed_lines"),
    )


def remove_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_bits: int = 21
) -> DataFrame:
    """Deduplicate text as in ``deduplicate_lines``, preserving all rows and columns of ``docs``."""
    return restore_original_columns(
        _with_removed_lines(docs, threshold, rarity_bits), _remaining_text()
    )


def _with_removed_lines(
    docs: DataFrame, threshold: float, rarity_bits: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    spark, rows = docs.sparkSession, keyed(docs)
    join = _SimilarityJoin(Fraction(threshold).limit_denominator(10_000))
    with Intermediates(spark) as intermediates:
        with Intermediates(spark) as sketch_scope:
            # Materialize so that retried tasks see the same line ids.
            hashed = materialize(_hash_distinct_lines(rows), compress=False)
            cleanup_shuffle_files(spark)
            levels = materialize(_frequency_levels(hashed, rarity_bits)).scalar()
            sketches = sketch_scope.keep(
                join.sketches(hashed, levels, rarity_bits), compress=False
            )
        cleanup_shuffle_files(spark)
        candidates = materialize(join.suspects(sketches))
        cleanup_shuffle_files(spark)
        lines = materialize(
            _with_text(sketches.join(candidates, "line_id", "left_semi"), rows)
        )
        cleanup_shuffle_files(spark)

        matched = (
            join.later_matches(candidates, lines)
            .select("place.*")
            .toDF(*ROW_KEY, "matched")
        )
        line_positions = sketches.select("place.*").unionByName(
            matched, allowMissingColumns=True
        )
        retained_indices = array_except(
            collect_list("line_no"), collect_list("matched")
        )
        # A document's lines are spread over all partitions, so map-side aggregation would not help.
        by_document = line_positions.repartition(*ROW_KEY).groupBy(*ROW_KEY)
        retained_lines = intermediates.keep(
            by_document.agg(retained_indices.alias("kept"))
        )

    def summarize(lines: Column) -> Column:
        other_indices = array_except(_line_indices(lines), coalesce("kept", array()))
        removed = F.filter(other_indices, lambda idx: _has_word(lines[idx]))
        return struct(F.size(lines).alias("n_lines"), removed.alias("removed"))

    result = rows.join(retained_lines, ROW_KEY, "left").withColumn(
        "outcome", let(_split_lines(), summarize)
    )
    return result.select("doc", "text", "outcome.*")


@dataclass(frozen=True)
class _SimilarityJoin:
    """Threshold-dependent join stages. The threshold is a fraction to keep comparisons exact."""

    threshold: Fraction

    def sketches(
        self, hashed: DataFrame, levels: Column, rarity_bits: int
    ) -> DataFrame:
        """Replace each line's word hashes with their count, a bitmap and a prefix of sorted keys.

        Key collisions only produce extra candidates.
        """

        def to_sort_key(word_hash: Column) -> Column:
            level = col("levels")[word_hash.bitwiseAND((1 << rarity_bits) - 1)]
            # Keys are never null. Marking them non-nullable lets Spark use a primitive sort.
            return coalesce(
                shiftleft(level.cast("long"), _HASH_BITS) + word_hash, lit(0)
            )

        def build_bitmap(merge_expr: str) -> Column:
            return expr(f"aggregate(hashes, 0L, (bits, h) -> {merge_expr})")

        flip_bit = "bits ^ shiftleft(1L, h)"
        size = F.size("hashes").cast("long")
        numer, denom = self.threshold.as_integer_ratio()
        prefix_length = (
            floor(size * (denom - numer) / denom) + 1 + _extra_prefix_length(size)
        )
        sketch_cols = {
            "size": size,
            "bits": build_bitmap(flip_bit),
            "half_bits": when(
                size > _ONE_BITMAP_WORDS, build_bitmap(f"if(h < 0, {flip_bit}, bits)")
            ),
            "prefix": F.slice(
                sort_array(transform("hashes", to_sort_key)), 1, prefix_length
            ),
        }
        return (
            hashed.withColumn("levels", levels)
            .withColumns(sketch_cols)
            .drop("hashes", "levels")
        )

    def suspects(self, sketches: DataFrame) -> DataFrame:
        """Return the small subset of prefix entries that could form a candidate pair.

        The semi join stops at an entry's first match. Hot keys bypass the join, which bounds the
        number of entries per key that a task has to buffer.
        """
        numer, denom = self.threshold.as_integer_ratio()
        size = col("size")
        # The overlap is bounded by the line length and by the words remaining from this position.
        max_overlap = least(size, size - col("position") + _extra_prefix_length(size))
        entries = sketches.select(
            "*", posexplode("prefix").alias("position", "key")
        ).select(
            *("key", "line_id", "size", "bits", "half_bits"),
            (floor(max_overlap * (numer + denom) / numer) - size).alias(
                "largest_partner"
            ),
        )
        is_hot_key = col("key") >= _FIRST_HOT_KEY
        non_skewed = entries.filter(~is_hot_key & (col("key") >= _FIRST_SHARED_KEY))
        filtered = non_skewed.alias("a").join(
            non_skewed.alias("b"), self._may_match(), "left_semi"
        )
        return filtered.union(entries.filter(is_hot_key))

    def later_matches(self, candidates: DataFrame, lines: DataFrame) -> DataFrame:
        """Return ``line_id`` and ``place`` of lines that match an earlier line. Rows may repeat."""
        entries = materialize(
            candidates.join(lines.select("line_id", "place"), "line_id")
        )
        first_per_key = entries.groupBy("key").agg(
            min_by(struct("*"), "place").alias("first")
        )
        first_pairs = self._candidates(
            materialize(first_per_key.select("first.*")), entries
        )
        top_pairs = first_pairs.groupBy("line_id").agg(
            expr("max_by(earlier, shared) AS earlier")
        )
        matched = materialize(self._verified(top_pairs, lines))
        unmatched = entries.join(matched, "line_id", "left_anti")
        return matched.union(
            self._verified(self._candidates(entries, unmatched), lines)
        )

    def _candidates(self, earlier: DataFrame, later: DataFrame) -> DataFrame:
        in_order = col("a.place") < col("b.place")
        joined = earlier.alias("a").join(later.alias("b"), self._may_match() & in_order)
        pair_cols = col("b.line_id"), col("a.line_id").alias("earlier")
        extra_length = _extra_prefix_length(least("a.size", "b.size")).alias("surplus")
        overlap_counts = joined.groupBy(*pair_cols, extra_length).agg(
            count("*").alias("shared")
        )
        return overlap_counts.filter("shared > surplus")

    def _may_match(self) -> Column:
        """Check that entries ``a`` and ``b`` pass prefix, length, position and bitmap filters."""
        total_size = expr("a.size + b.size")
        # Each word flips one bit, so the Hamming distance is a lower bound on the differing words.
        full_xor = "a.bits ^ b.bits"
        half_xor = "a.half_bits ^ b.half_bits"
        split_distance = f"bit_count({half_xor}) + bit_count({full_xor} ^ {half_xor})"
        hamming_distance = expr(f"coalesce({split_distance}, bit_count({full_xor}))")
        return (
            expr(
                "a.key = b.key AND a.size <= b.largest_partner AND b.size <= a.largest_partner"
            )
            & self._is_enough(shiftright(total_size - hamming_distance, 1), total_size)
            & expr("a.line_id != b.line_id")
        )

    def _verified(self, pairs: DataFrame, lines: DataFrame) -> DataFrame:
        def is_similar(words: Column, other_words: Column) -> Column:
            overlap = F.size(array_intersect(words, other_words)).cast("long")
            return self._is_enough(
                overlap, (F.size(words) + F.size(other_words)).cast("long")
            )

        def matches_earlier(words: Column) -> Column:
            return let(
                _word_set("other"), lambda other_words: is_similar(words, other_words)
            )

        earlier = lines.select(
            col("line_id").alias("earlier"), col("line").alias("other")
        )
        joined = pairs.join(lines, "line_id").join(earlier, "earlier")
        return joined.filter(let(_word_set("line"), matches_earlier)).select(
            "line_id", "place"
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with this overlap and summed size meet the Jaccard threshold."""
        numer, denom = self.threshold.as_integer_ratio()
        return overlap * (numer + denom) >= total_size * numer


def _extra_prefix_length(size: Column) -> Column:
    """Return how many extra prefix keys a line gets and must share; long lines saturate bitmaps."""
    return shiftright(size, 6)


def _hash_distinct_lines(rows: DataFrame) -> DataFrame:
    """Return an id, position and distinct-word hashes for the first occurrence of each line."""
    lines = rows.select(*ROW_KEY, posexplode(_split_lines()).alias("line_no", "line"))
    # Whitespace-only lines get no hashes, so they never match another line.
    non_empty = lines.filter(col("line") != "").withColumn("digest", xxhash64("line"))
    return first_n_per_key(
        non_empty, ["digest", "line"], [*ROW_KEY, "line_no"], 1
    ).select(
        monotonically_increasing_id().alias("line_id"),
        struct(*ROW_KEY, "line_no").alias("place"),
        transform(_word_set("line"), lambda word: F.hash(word)).alias("hashes"),
    )


def _frequency_levels(hashed: DataFrame, rarity_bits: int) -> DataFrame:
    """Return a single row with an array of word frequency levels, indexed by hash bucket."""
    spark = hashed.sparkSession
    n_files = len(hashed.inputFiles())
    # Each task emits a partial count per bucket it sees, so fewer, larger tasks shuffle less data.
    n_tasks = max(spark.sparkContext.defaultParallelism, n_files // _FILES_PER_TASK)
    words = hashed.coalesce(n_tasks).select(explode("hashes").alias("hash"))
    buckets = words.select(
        col("hash").bitwiseAND((1 << rarity_bits) - 1).cast("long").alias("id")
    )
    counts = (
        spark.range(1 << rarity_bits)
        .join(buckets.groupBy("id").count(), "id", "left")
        .fillna(0)
    )
    level = least(floor(log2(col("count") + 1) * _LEVELS_PER_DOUBLING), lit(127))
    packed = col("id") * 256 + level
    sorted_packed = sort_array(collect_list(packed))
    return counts.agg(
        transform(sorted_packed, lambda x: (x % 256).cast("byte")).alias("levels")
    )


def _with_text(sketches: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the id, position and text of the given lines, splitting each document only once."""
    line_refs = sketches.groupBy(
        *[col("place")[name].alias(name) for name in ROW_KEY]
    ).agg(collect_list(struct("line_id", "place")).alias("wanted"))

    def attach_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("line", lines[ref.place.line_no])
        )

    line_texts = rows.join(line_refs, ROW_KEY).select(
        inline(let(_split_lines(), attach_text))
    )
    return line_texts.dropDuplicates(["line_id"])


def _remaining_text() -> Column:
    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(_line_indices(lines), "removed")
        return array_join(transform(retained_indices, lambda idx: lines[idx]), "\n")

    return when(F.size("removed") == 0, col("text")).otherwise(
        let(_split_lines(), rebuild_text)
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _line_indices(lines: Column) -> Column:
    return sequence(lit(0), F.size(lines) - 1)


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _split_words(line: str) -> Column:
    """Split a line into words, possibly with empty strings. A space-only split is 3x as fast."""
    has_other_whitespace = reduce(
        or_, [col(line).contains(char) for char in "\t\v\f\r"]
    )
    return when(has_other_whitespace, split_on_whitespace(line)).otherwise(
        split(line, " ")
    )


def _word_set(line: str) -> Column:
    return array_except(_split_words(line), array(lit("")))
