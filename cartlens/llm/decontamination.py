"""Detect verbatim, edited or paraphrased benchmark items in training documents.

Rare word n-grams from the items are used as seeds. Documents are scanned once, and only passages
that may contain a seed are emitted. A join on the seeds produces candidate passage-item pairs.
Passages from one text that match the same item are merged and scored with word-level
Smith-Waterman alignment. The benchmark is joined like any other table, so it can be any size; only
a bounded-size Bloom filter of its seeds is broadcast.

Content shared by many items, such as a reading passage, is seeded once for all of them. A text
containing it is aligned against one representative item, plus any items whose own seeds it also
contains.
"""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    first,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    percent_rank,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cartlens.llm import ragged
from cartlens.llm.joins import KeyFilter, skew_safe_join
from cartlens.llm.tasks import map_texts
from cartlens.llm.words import ngram_hashes, split_normalised_words
from cartlens.sources.workspace import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

# A passage is a segment of this many words plus the same amount of context on each side.
_SEGMENT_WORDS = 128
# An n-gram is common if it occurs in more than _COMMON_ITEMS items. A run of common n-grams covering
# at least _TEMPLATE_WORDS words is a template, such as an instruction that prefixes many questions.
_COMMON_ITEMS, _TEMPLATE_WORDS = 8, 8
# A common run of this many words is too long for an instruction and counts as item content.
_CONTENT_WORDS = 32
# Fraction of an item's n-grams eligible as seeds, preferring those made of rarer words.
_SEED_SHARE = 0.8
_FEW_SEEDS = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    min_overlap: float = 0.5,
    min_words: int = 8,
    sufficient_words: int = 13,
) -> DataFrame:
    """Flag ``docs`` whose ``text`` contains a match for the ``text`` of any ``benchmark`` item.

    Case, punctuation and whitespace are ignored. An alignment scores +2 per matching word and -1
    per substitution, insertion or deletion. A document is ``contaminated`` if an alignment reaches
    ``min_overlap`` of the item's exact-match score and is equivalent to at least ``min_words``
    matching words (or the whole item, if shorter). A score equivalent to ``sufficient_words``
    matching words always qualifies. A match becomes a candidate when one passage contains two
    intact seeds of ``seed_words`` words, or one for an item with few seeds. It is then aligned
    over its full length.

    An item with a template is evaluated on its non-template words, so the template alone never
    flags a document and omitting it does not prevent detection. If there are fewer than
    ``min_words`` such words, a match must meet the threshold for the whole item and also cover
    ``min_overlap`` of those words.

    Only short shared runs are templates. Regardless of how many items share it, text counts in
    full if it is a run of 32 words, if its runs total 32 words and ``min_overlap`` of the item, or
    if they leave no ``seed_words`` consecutive words, as in variants that differ only by a number.
    A question of at least ``min_words`` is still detected without the surrounding shared text.

    Returns one row per ``doc_id`` with a ``contaminated`` flag. Contaminated rows have the best
    matching ``item_id`` (ties go to the smallest) and a ``similarity`` of up to 1; other rows have
    similarity 0. Null or empty texts on either side never match, nor do items shorter than a seed.
    Rows with the same id, including null, share one result. Other columns are ignored. Empty
    ``docs`` returns no rows, and an empty ``benchmark`` flags no documents.
    """
    items = materialize(_distinct_items(benchmark, seed_words), "benchmark-items")
    ngrams = materialize(_ngram_frequencies(items, seed_words), "benchmark-grams")
    shared_text = materialize(
        _split_shared_text(items, ngrams, seed_words, min_overlap), "benchmark-shared"
    )

    def meets_threshold(word_score: Column, length: Column) -> Column:
        threshold = greatest(min_overlap * length, least(length, lit(min_words)))
        return word_score >= least(threshold, lit(sufficient_words))

    # Parts too short to meet the threshold on their own do not need seeds.
    parts = _shared_parts(shared_text).filter(
        meets_threshold(col("part_length"), col("own_length"))
    )
    seeds = _rare_seeds(ngrams).unionByName(
        _part_seeds(parts), allowMissingColumns=True
    )
    seeds = materialize(seeds, "benchmark-seeds")
    items = items.drop("grams").join(
        shared_text.select("item", "template", "common"), "item", "left"
    )

    word_score = col("score") / MATCH
    own_word_score = col("own_score") / MATCH
    length = size("words")
    own_length = col("own_length")
    is_match = when(
        own_length >= min_words, meets_threshold(own_word_score, own_length)
    ).otherwise(
        meets_threshold(word_score, length)
        & (own_word_score >= min_overlap * own_length)
    )
    rare_word_score = col("rare_score") / MATCH
    rare_length = col("rare_length")
    is_match |= (rare_length >= min_words) & meets_threshold(
        rare_word_score, rare_length
    )
    match = struct((-word_score / length).alias("distance"), "item_id")
    best_matches = (
        skew_safe_join(
            _find_candidates(docs, seeds, parts, seed_words), items, ["item"], "inner"
        )
        .withColumn("alignment", _alignment_scores(seed_words))
        .select("doc_id", "item_id", "words", "alignment.*")
        .groupBy("doc_id")
        .agg(F.min(when(is_match, match)).alias("best"))
        .filter("best IS NOT NULL")
    )
    return skew_safe_join(
        docs.select(col("doc_id").cast("long")).distinct(), best_matches, ["doc_id"]
    ).select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        "best.item_id",
        coalesce(-col("best.distance"), lit(0.0)).alias("similarity"),
    )


def smith_waterman(
    query: np.ndarray, target: np.ndarray, match_scores: np.ndarray | int = MATCH
) -> int:
    """Return the best local alignment score, using ``match_scores`` for the words of ``query``.

    Cells in one row of the scoring matrix depend on each other only through gaps. With a linear
    gap penalty this reduces to a running maximum, so each row is vectorised and memory is linear
    in the length of the longer sequence.
    """
    if len(query) <= len(target):
        row_inputs = zip(query, np.broadcast_to(match_scores, len(query)))
        longer = target
    else:
        row_inputs = zip(target, repeat(match_scores))
        longer = query
    gap_penalties = GAP * np.arange(len(longer) + 1)
    row = np.zeros_like(gap_penalties)
    best_scores = np.zeros_like(gap_penalties)
    for word, match_score in row_inputs:
        diagonal = row[:-1] + np.where(longer == word, match_score, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max())


def _distinct_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Deduplicate items by their hashed ``words``, adding an ``item`` key and ordered n-grams."""

    def hash_texts(texts: pa.Array, batch: pa.RecordBatch) -> pa.Table:
        words = split_normalised_words(texts)
        hashes = words.hashes()
        ngrams, offsets = ngram_hashes(hashes, words.offsets, seed_words)
        return pa.table(
            {
                "item_id": batch["item_id"],
                "words": ragged.as_lists(hashes.astype(np.int32), words.offsets),
                "grams": ragged.as_lists(ngrams.view(np.int64), offsets),
            }
        )

    texts = benchmark.select(col("item_id").cast("long"), "text")
    return (
        map_texts(
            texts, hash_texts, "item_id long, words array<int>, grams array<long>"
        )
        .filter(size("words") >= seed_words)
        .groupBy("words", "grams")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("grams"))
    )


def _ngram_frequencies(items: DataFrame, seed_words: int) -> DataFrame:
    """Compute ``holders`` (item count), ``is_rare`` and ``commonness`` per n-gram occurrence.

    Frequency is measured within the benchmark, because using the corpus would cause frequently
    leaked items to lose their seeds. Every item keeps its rarest n-grams, even if all are common.
    """
    words = items.select("item", "grams", posexplode("words").alias("place", "word"))
    words = words.select("item", "place", "word", get("grams", "place").alias("seed"))
    word_counts = words.groupBy("word").agg(count("*").alias("uses"))
    item_counts = words.groupBy("seed").agg(count_distinct("item").alias("holders"))

    item_window = Window.partitionBy("item")
    log_frequency = F.sum(log("uses")).over(
        item_window.orderBy("place").rowsBetween(0, seed_words - 1)
    )
    rare_threshold = greatest(F.min("holders").over(item_window), lit(_COMMON_ITEMS))
    return (
        skew_safe_join(
            skew_safe_join(words, word_counts, ["word"]),
            item_counts.filter("holders > 1"),
            ["seed"],
        )
        .fillna({"holders": 1})
        .withColumn("commonness", log_frequency)
        .filter("seed IS NOT NULL")
        .withColumn("is_rare", col("holders") <= rare_threshold)
        .select("item", "place", "seed", "holders", "commonness", "is_rare")
    )


def _rare_seeds(ngrams: DataFrame) -> DataFrame:
    """Select the ``seed`` n-grams of each ``item``, with its ``hits_needed`` threshold."""
    item_window = Window.partitionBy("item")
    min_hits = when(count("*").over(item_window) > _FEW_SEEDS, 2).otherwise(1)
    return (
        ngrams.filter("is_rare")
        .select("item", "seed", "commonness")
        .distinct()
        .withColumn("rank", percent_rank().over(item_window.orderBy("commonness")))
        .filter(col("rank") <= _SEED_SHARE)
        .select("item", "seed", min_hits.alias("hits_needed"))
    )


def _split_shared_text(
    items: DataFrame, ngrams: DataFrame, seed_words: int, min_overlap: float
) -> DataFrame:
    """For items with common n-grams, split those n-grams into a template and shared content.

    ``template`` holds the template's word positions, and ``common`` the word positions of all
    shared runs of at least ``_TEMPLATE_WORDS`` words. Each content entry in ``parts`` holds its
    n-gram positions (``places``) and the number of words they cover (``part_length``).
    """

    def split_item(length: int, common_ngrams: list[dict]) -> tuple[list, ...]:
        positions, item_counts = (
            np.array([ngram[key] for ngram in common_ngrams])
            for key in ("place", "holders")
        )
        is_template = _template_mask(
            length, positions, item_counts, seed_words, min_overlap
        )
        parts = [
            (part.tolist(), len(np.unique(part[:, None] + np.arange(seed_words))))
            for part in _shared_content_positions(positions, is_template, seed_words)
        ]
        return (
            np.flatnonzero(is_template).tolist(),
            _common_words(positions, seed_words),
            parts,
        )

    @arrow_udf(
        "template array<int>, common array<int>, "
        "parts array<struct<places: array<int>, part_length: int>>"
    )
    def split_item_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        positions_type = pa.list_(pa.int32())
        part_type = pa.struct({"places": positions_type, "part_length": pa.int32()})
        result_type = pa.struct(
            {
                "template": positions_type,
                "common": positions_type,
                "parts": pa.list_(part_type),
            }
        )
        for columns in batches:
            yield pa.array(
                [split_item(*(cell.as_py() for cell in row)) for row in zip(*columns)],
                result_type,
            )

    return (
        ngrams.filter("NOT is_rare")
        .groupBy("item")
        .agg(sort_array(collect_list(struct("place", "holders"))).alias("common"))
        .join(items.withColumn("length", size("words")), "item")
        .withColumn("divided", split_item_udf("length", "common"))
        .select("item", "item_id", "length", "grams", "divided.*")
    )


def _shared_parts(shared_text: DataFrame) -> DataFrame:
    """Explode shared content into one row per ``item`` and ``part``, with the part's ``seeds``.

    Items share a part if they have the same n-grams at the same relative offsets and templates of
    the same length. A match on the part then has the highest overlap with the shortest such item.
    """
    positions = col("places")
    template_length = size("template")
    seeds = transform(positions, lambda pos: get("grams", pos))
    relative_offsets = transform(positions, lambda pos: pos - positions[0])
    return shared_text.select("*", inline("parts")).select(
        "item",
        "item_id",
        "part_length",
        (col("length") - template_length).alias("own_length"),
        xxhash64(seeds, relative_offsets, template_length).alias("part"),
        array_distinct(seeds).alias("seeds"),
    )


def _part_seeds(parts: DataFrame) -> DataFrame:
    """Assign the seeds of each ``part`` to its shortest ``item``, breaking ties by smallest id."""
    representative = min_by("item", struct("own_length", "item_id", "item"))
    min_hits = when(size("seeds") > _FEW_SEEDS, 2).otherwise(1)
    return (
        parts.groupBy("part")
        .agg(representative.alias("item"), first("seeds").alias("seeds"))
        .select(
            "part",
            "item",
            explode("seeds").alias("seed"),
            min_hits.alias("hits_needed"),
        )
    )


def _find_candidates(
    docs: DataFrame, seeds: DataFrame, parts: DataFrame, seed_words: int
) -> DataFrame:
    """Collect the ordered ``passages`` with enough seed hits for each text and ``item`` pair.

    Passages matching one of the item's shared ``parts`` are included, whichever item represents
    that part. The passages for a pair total at most three times the word count of the text.
    """
    seed_filter = KeyFilter(seeds.select("seed"))
    text_key = xxhash64("doc_id", "text").alias("text_key")
    passages = map_texts(
        docs.select(col("doc_id").cast("long"), text_key, "text"),
        lambda texts, batch: _seeded_passages(texts, batch, seed_filter, seed_words),
        "doc_id long, text_key long, start long, passage_words binary, seeds array<long>",
    )
    passage_key = xxhash64("doc_id", "text_key", "start", "passage_words")
    passages = materialize(passages.withColumn("passage", passage_key), "passages")
    hits = passages.select("passage", explode("seeds").alias("seed"))
    matches = (
        skew_safe_join(hits, seeds, ["seed"], "inner")
        .groupBy("passage", "item", "part", "hits_needed")
        .agg(count_distinct("seed").alias("hits"))
        .filter("hits >= hits_needed")
        .join(passages.drop("seeds").distinct(), "passage")
        .select("doc_id", "text_key", "item", "part", "start", "passage_words")
    )
    matches = materialize(matches, "seeded-passages")
    candidates = matches.select("text_key", "item").distinct()
    candidates = skew_safe_join(
        candidates, parts.select("item", "part"), ["item"], "inner"
    )
    return (
        matches.unionByName(candidates.join(matches.drop("item"), ["text_key", "part"]))
        .drop("part")
        .distinct()
        .groupBy("doc_id", "text_key", "item")
        .agg(
            sort_array(collect_list(struct("start", "passage_words"))).alias("passages")
        )
    )


def _seeded_passages(
    texts: pa.Array, batch: pa.RecordBatch, seed_filter: KeyFilter, seed_words: int
) -> pa.Table:
    """Extract the passage and its candidate seeds for each segment with a Bloom filter hit."""
    words = split_normalised_words(texts)
    hashes = words.hashes()
    ngrams, offsets = ngram_hashes(hashes, words.offsets, seed_words)
    hits = seed_filter.passing(ngrams)
    row_indices = np.searchsorted(offsets, hits, side="right") - 1
    positions_in_text = hits - offsets[row_indices]
    positions = words.offsets[row_indices] + positions_in_text

    segment_starts, first_indices = np.unique(
        positions - positions_in_text % _SEGMENT_WORDS, return_index=True
    )
    row_indices = row_indices[first_indices]
    starts = np.maximum(segment_starts - _SEGMENT_WORDS, words.offsets[row_indices])
    stops = np.minimum(
        segment_starts + 2 * _SEGMENT_WORDS, words.offsets[row_indices + 1]
    )
    first_hits = np.searchsorted(positions, starts)
    hit_counts = np.searchsorted(positions, stops) - first_hits
    passage_words = hashes[ragged.concat_ranges(starts, stops - starts)].astype(
        np.int32
    )
    seeds = ngrams[hits[ragged.concat_ranges(first_hits, hit_counts)]].view(np.int64)
    return pa.table(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "text_key": batch["text_key"].take(row_indices),
            "start": (starts - words.offsets[row_indices]).astype(np.int64),
            "passage_words": ragged.as_binary(
                passage_words, ragged.lengths_to_offsets(stops - starts)
            ),
            "seeds": ragged.as_lists(seeds, ragged.lengths_to_offsets(hit_counts)),
        }
    )


def _alignment_scores(seed_words: int) -> Column:
    """Compute the best alignment ``score`` of an item's ``words`` against the ``passages``.

    ``own_score`` gives no credit for ``template`` words, and ``rare_score`` gives none for
    ``common`` words.
    """
    fields = ("score", "own_score", "own_length", "rare_score", "rare_length")

    def align(
        words: list, template: list | None, common: list | None, passages: list
    ) -> tuple:
        item_words = np.array(words, np.int32)
        runs = list(_merge_passages(passages))

        def score_excluding(positions: list[int]) -> tuple[int, int]:
            match_scores = np.full(len(item_words), MATCH)
            match_scores[positions] = 0
            return max(
                smith_waterman(item_words, run, match_scores) for run in runs
            ), len(item_words) - len(positions)

        full_result = score_excluding([])
        own_result = score_excluding(template) if template else full_result
        rare_result = own_result if common == template else score_excluding(common)
        return full_result[0], *own_result, *rare_result

    @arrow_udf(", ".join(f"{field} long" for field in fields))
    def align_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        result_type = pa.struct(dict.fromkeys(fields, pa.int64()))
        for columns in batches:
            yield pa.array(
                [align(*(cell.as_py() for cell in row)) for row in zip(*columns)],
                result_type,
            )

    return align_udf("words", "template", "common", "passages")


def _merge_passages(passages: list[dict]) -> Iterator[np.ndarray]:
    """Merge the sorted passages of one text into contiguous runs of words."""
    chunks, stop = [], 0
    for passage in passages:
        start = passage["start"]
        words = np.frombuffer(passage["passage_words"], np.int32)
        if chunks and start > stop:
            yield np.concatenate(chunks)
            chunks = []
        chunks.append(words[max(stop - start, 0) :])
        stop = max(stop, start + len(words))
    yield np.concatenate(chunks)


def _common_words(positions: np.ndarray, seed_words: int) -> list[int]:
    """Return the word positions in shared runs, given the sorted positions of common n-grams."""
    spans = (
        range(positions[run][0], positions[run][-1] + seed_words)
        for run in _consecutive_runs(positions)
    )
    return [pos for span in spans if len(span) >= _TEMPLATE_WORDS for pos in span]


def _template_mask(
    length: int,
    positions: np.ndarray,
    item_counts: np.ndarray,
    seed_words: int,
    min_overlap: float,
) -> np.ndarray:
    """Return a mask of an item's template words, given the sorted positions of common n-grams.

    If the short runs make up the body of the item, retry with only the n-grams that occur in many
    more items.
    """
    while len(positions):
        is_template = np.zeros(length, bool)
        for start, stop in _short_runs(positions, item_counts, seed_words):
            is_template[start:stop] = True
        has_question = sliding_window_view(~is_template, seed_words).all(axis=1).any()
        if has_question and is_template.sum() < max(
            _CONTENT_WORDS, min_overlap * length
        ):
            return is_template
        positions, item_counts = _frequent_ngrams(positions, item_counts)
    return np.zeros(length, bool)


def _short_runs(
    positions: np.ndarray, item_counts: np.ndarray, seed_words: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) for each template-length run, including any inside a longer, rarer run."""
    stack = [(positions, item_counts)]
    while stack:
        positions, item_counts = stack.pop()
        for run in _consecutive_runs(positions):
            start = positions[run][0]
            stop = positions[run][-1] + seed_words
            if stop - start >= _CONTENT_WORDS:
                stack.append(_frequent_ngrams(positions[run], item_counts[run]))
            elif stop - start >= _TEMPLATE_WORDS:
                yield start, stop


def _frequent_ngrams(
    positions: np.ndarray, item_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the n-grams whose item count exceeds the minimum by more than ``_COMMON_ITEMS``."""
    is_frequent = item_counts - item_counts.min() > _COMMON_ITEMS
    return positions[is_frequent], item_counts[is_frequent]


def _shared_content_positions(
    positions: np.ndarray, is_template: np.ndarray, seed_words: int
) -> Iterator[np.ndarray]:
    """Yield positions of common non-template n-grams: each long run, then the rest combined."""
    positions = positions[
        ~sliding_window_view(is_template, seed_words).all(axis=1)[positions]
    ]
    short_runs = []
    for run in _consecutive_runs(positions):
        if len(positions[run]) + seed_words - 1 >= _CONTENT_WORDS:
            yield positions[run]
        else:
            short_runs.append(positions[run])
    if short_runs:
        yield np.concatenate(short_runs)


def _consecutive_runs(positions: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive values in the sorted ``positions``."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            ragged.run_offsets(positions - np.arange(len(positions)))
        )
    ]
