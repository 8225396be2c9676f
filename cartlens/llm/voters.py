"""Toxicity labelling functions (LFs): lexicons, patterns, and terms mined from labelled documents.

Each LF either fires or abstains. LFs may be noisy, since the label model estimates their accuracy.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    left,
    lit,
    log,
    right,
    struct,
)

from cartlens.llm import ragged
from cartlens.llm.tasks import map_texts
from cartlens.llm.words import TokenizedTexts, split_normalised_words, window_hashes
from cartlens.sources.workspace import materialize

# Common abusive English words, by category.
LEXICONS = {
    "stupidity": """brainless cretin dimwit dumb dumbass halfwit idiot idiotic idiots imbecile
        moron moronic morons stupid""",
    "ridicule": "buffoon clown clowns creep fool freak jerk loser losers weirdo",
    "contempt": "contemptible despicable disgusting pathetic repulsive revolting vile worthless",
    "dehumanising": "filth garbage lowlife scum scumbag subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit fuck fucker fucking motherfucker shit wanker",
}
# RE2 patterns for abusive phrasing and tone.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a total|a complete)\b",
    "threat": r"(?i)\b(?:kill yourself|go die|drop dead|(?:will|'ll|gonna) (?:kill|hurt) you)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|screw you|piss off|hate you|nobody likes you)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]+t|b[*!1]+tch|a[*$]{2}hole|[i1]d[i1]0t)",
    "shouting": r"(?:[A-Z]{3,}[ ,]+){2}[A-Z]{3,}!!",
}
# Slice bounds for each view of a word (whole word, prefix or suffix). Shorter words are kept whole.
WORD_SLICES = {
    "word": (0, None),
    "start4": (0, 4),
    "start5": (0, 5),
    "end4": (-4, None),
}
# LFs over the hits of all term lists, as (minimum hits, window size in words). Consecutive hits on
# the same word count once. ``frequent`` instead thresholds the hit ratio of the whole text.
PROXIMITY_RULES = {
    "repeated": (2, np.inf),
    "two_close": (2, 200),
    "three_close": (3, 400),
}
_MIN_HIT_RATIO = 0.004

MAX_LABELLING_FUNCTIONS = 20


class LabellingFunctions(NamedTuple):
    """LFs by name: ``lists`` holds (view, terms) pairs and ``patterns`` holds regexes."""

    lists: Mapping[str, tuple[str, list[str]]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lists, *self.patterns, *PROXIMITY_RULES, "frequent"]

    def vote(
        self, passages: pa.Array, words: TokenizedTexts, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's vote bitmask (one bit per LF) and the index of its top-voted passage.

        Text i starts at ``offsets[i]`` in ``passages``. ``words`` holds the tokenised passages.
        """
        word_masks = np.zeros(len(words.vocabulary), np.int32)
        for lf_index, (view, terms) in enumerate(self.lists.values()):
            is_listed = pc.is_in(
                slice_words(words.vocabulary, view), pa.array(terms, pa.string())
            )
            word_masks[pc.indices_nonzero(is_listed).to_numpy()] |= 1 << lf_index
        hits = np.flatnonzero((word_masks > 0)[words.codes])
        passage_masks = np.zeros(len(passages), np.int64)
        hit_passages = np.searchsorted(words.offsets, hits, side="right") - 1
        np.bitwise_or.at(passage_masks, hit_passages, word_masks[words.codes[hits]])
        vote_masks = np.bitwise_or.reduceat(passage_masks, offsets[:-1])

        # Match patterns against full texts, since a phrase may span a passage boundary.
        # Prefilter with the combined pattern to find the few matching texts in a single scan.
        content, byte_offsets = ragged.from_binary(passages, np.uint8)
        full_texts = ragged.as_binary(content, byte_offsets[offsets]).view(pa.string())
        combined_pattern = "|".join(
            f"(?:{pattern})" for pattern in self.patterns.values()
        )
        candidates = np.flatnonzero(_matches_regex(full_texts, combined_pattern))
        candidate_passages = ragged.concat_ranges(
            offsets[candidates], np.diff(offsets)[candidates]
        )
        for lf_index, pattern in enumerate(self.patterns.values(), len(self.lists)):
            vote_masks[
                candidates[_matches_regex(full_texts.take(candidates), pattern)]
            ] |= (1 << lf_index)
            passage_masks[
                candidate_passages[
                    _matches_regex(passages.take(candidate_passages), pattern)
                ]
            ] |= (1 << lf_index)

        for lf_index, text_indices in enumerate(
            _iter_frequency_votes(words, hits, offsets), self.names.index("repeated")
        ):
            vote_masks[text_indices] |= 1 << lf_index
        ranked_passages = np.lexsort(
            (
                -np.bitwise_count(passage_masks).astype(int),
                ragged.parent_indices(offsets),
            )
        )
        return vote_masks, ranked_passages[offsets[:-1]]

    def unpack(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a boolean matrix with a row per mask and a column per LF."""
        return vote_masks[:, None] >> np.arange(len(self.names)) & 1 == 1


def _matches_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def _iter_frequency_votes(
    words: TokenizedTexts, hits: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices of matching texts for each proximity rule, then for ``frequent``."""
    text_bounds = words.offsets[offsets]
    hit_texts = np.searchsorted(text_bounds, hits, side="right") - 1
    run_starts = ragged.run_offsets(hit_texts << 32 | words.codes[hits])[:-1]
    for min_hits, window_size in PROXIMITY_RULES.values():
        first = run_starts[: 1 - min_hits]
        last = run_starts[min_hits - 1 :]
        yield hit_texts[
            first[
                (hit_texts[first] == hit_texts[last])
                & (hits[last] - hits[first] < window_size)
            ]
        ]
    yield np.flatnonzero(
        np.diff(np.searchsorted(hits, text_bounds))
        > _MIN_HIT_RATIO * np.diff(text_bounds)
    )


def slice_words(words: pa.Array, view: str) -> pa.Array:
    return (
        words if view == "word" else pc.utf8_slice_codeunits(words, *WORD_SLICES[view])
    )


def build_labelling_functions(
    labelled_docs: DataFrame,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
) -> LabellingFunctions:
    """Build LFs from the lexicons and patterns, plus one per view mined from ``labelled_docs``."""
    capacity = MAX_LABELLING_FUNCTIONS - len(WORD_SLICES) - len(PROXIMITY_RULES) - 1
    if len(lexicons) + len(patterns) > capacity:
        raise ValueError(f"At most {capacity} lexicons and patterns can vote")
    lexicon_lfs = {
        name: ("word", words.lower().split()) for name, words in lexicons.items()
    }
    mined_lfs = {
        f"mined_{view}": (view, terms)
        for view, terms in mine_toxic_terms(labelled_docs).items()
    }
    return LabellingFunctions(lexicon_lfs | mined_lfs, dict(patterns))


def mine_toxic_terms(
    labelled_docs: DataFrame, min_lift: float = 20.0, max_terms: int = 20_000
) -> dict[str, list[str]]:
    """Return the words and affixes in ``text`` that indicate a ``toxic`` label, grouped by view.

    A term must be at least ``min_lift`` times as frequent in toxic rows as in the others, and
    statistically significant after Bonferroni correction. The ``max_terms`` most significant are
    returned. Duplicate toxic texts add no evidence, because a word is counted once per distinct
    pair of neighbouring words.
    """
    word_stats = map_texts(
        labelled_docs, _extract_word_stats, "word string, context long, clean long"
    )
    term_structs = [
        struct(
            lit(view).alias("view"),
            _slice_word_column("word", *WORD_SLICES[view]).alias("cue"),
        )
        for view in WORD_SLICES
    ]
    counts = materialize(
        word_stats.groupBy("word")
        .agg(count_distinct("context").alias("toxic"), F.sum("clean").alias("clean"))
        .select(inline(array(*term_structs)), "toxic", "clean")
        .groupBy("view", "cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "cue-counts",
    )
    toxic, clean = col("toxic"), col("clean")
    totals = counts.agg(count_if(toxic > 1), F.sum(toxic), F.sum(clean))
    n_candidates, total_toxic, total_clean = totals.first()
    terms: dict[str, list[str]] = {view: [] for view in WORD_SLICES}
    if not (n_candidates and total_clean):
        return terms
    base_rate = total_toxic / (total_toxic + total_clean)
    term_count = toxic + clean
    # By the Chernoff bound, such counts occur by chance with probability below exp(-llr), where
    # llr is the log-likelihood ratio.
    llr = toxic * log(toxic / term_count / base_rate)
    llr += coalesce(clean * log(clean / term_count / (1 - base_rate)), lit(0.0))
    meets_min_lift = toxic / total_toxic >= min_lift * clean / total_clean
    ranked_terms = counts.filter(
        meets_min_lift & (llr > float(np.log(100 * n_candidates)))
    ).orderBy(llr.desc(), "view", "cue")
    for row in ranked_terms.limit(max_terms).collect():
        terms[row["view"]].append(row["cue"])
    return terms


def _slice_word_column(column: str, start: int, stop: int | None) -> Column:
    if start:
        return right(column, lit(-start))
    return left(column, lit(stop)) if stop else col(column)


def _extract_word_stats(texts: pa.Array, rows: pa.RecordBatch) -> pa.Table:
    """Return a ``context`` hash for each word in toxic texts, and word counts for ``clean`` ones."""
    words = split_normalised_words(texts)
    is_toxic = (
        rows["toxic"].to_numpy(zero_copy_only=False).repeat(np.diff(words.offsets))
    )
    # Pad between texts so that context windows do not cross row boundaries.
    positions = np.arange(len(words.codes)) + ragged.parent_indices(words.offsets)
    padded_hashes = np.zeros(len(words.codes) + len(texts) + 1, np.uint64)
    padded_hashes[positions + 1] = words.hashes()
    contexts = window_hashes(padded_hashes, 3)[positions[is_toxic]].view(np.int64)
    clean_counts = np.bincount(words.codes[~is_toxic])
    clean_codes = np.flatnonzero(clean_counts)
    toxic_stats = {
        "word": words.vocabulary.take(words.codes[is_toxic]),
        "context": contexts,
        "clean": np.zeros_like(contexts),
    }
    clean_stats = {
        "word": words.vocabulary.take(clean_codes),
        "clean": clean_counts[clean_codes],
    }
    return pa.concat_tables(
        [pa.table(toxic_stats), pa.table(clean_stats)], promote_options="default"
    )
