"""Main text extraction from web pages by sequence labelling of HTML blocks.

Each leaf block is encoded as a feature vector of its tag path, hashed words and a few shape
features. A bidirectional LSTM classifies each block in the context of the whole page, so it can
keep a two-word paragraph inside an article and drop a well-written comment that follows it.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, when

from cartlens.llm import ragged
from cartlens.llm.html_blocks import NAMED_BITS, PATH_BITS, Block, extract_blocks
from cartlens.llm.html_examples import Example, LayoutGenerator, label_from_markup
from cartlens.llm.lstm import BiLstm, train
from cartlens.llm.sampling import bounded_sample
from cartlens.llm.tasks import sanitize_text, text_column
from cartlens.llm.words import split_normalised_words

_WORD_BUCKETS = 32
_SHAPE_MEASURES = 5
_HASHED_FEATURES = slice(NAMED_BITS, PATH_BITS + _WORD_BUCKETS)
_HIDDEN_SIZE = 24
_BATCH_PAGES = 24
_MAX_EXAMPLE_LENGTH = 300
_LAYOUT_WORDS = 50_000
_SLICE_BYTES = 1 << 20


class BlockLabeller:
    """A trained block classifier, about 100 KB in size."""

    def __init__(self, network: BiLstm) -> None:
        self._network = network

    def main_text(self, html: Column | str) -> Column:
        """Return the text of the blocks labelled as content, one per line in page order.

        The whole page is processed, however long or malformed. Null pages and pages without
        content yield an empty string. The result does not depend on any other row or column.
        """
        return text_column(self.extract, html, "string", _SLICE_BYTES)

    def extract(self, pages: pa.Array) -> pa.Array:
        """Compute ``main_text`` for one slice of pages."""
        page_blocks = [extract_blocks(html) for html in pages.to_pylist()]
        features, offsets = block_features(page_blocks)
        is_content = iter((self._network.logits(features, offsets) > 0).tolist())
        texts = [
            "\n".join([b.text for b in blocks if next(is_content)])
            for blocks in page_blocks
        ]
        return pa.array(texts, pa.string())


def fit_block_labeller(
    pages: DataFrame,
    sample_size: int = 256,
    max_page_bytes: int = 200_000,
    n_layouts: int = 1500,
    steps: int = 300,
) -> BlockLabeller:
    """Train on sampled ``html`` from ``pages`` and ``n_layouts`` synthetic pages using its words.

    The sample has at most ``sample_size`` distinct pages of at most ``max_page_bytes`` each.
    Null pages and other columns are ignored. If the table is empty, only synthetic pages are
    used. Training is deterministic and independent of the input partitioning.
    """
    eligible_html = when(octet_length("html") <= max_page_bytes, col("html"))
    sample = bounded_sample(
        pages.select(sanitize_text(eligible_html).alias("html")), sample_size
    )
    return train_block_labeller(
        sorted(html for (html,) in sample.collect()), n_layouts, steps
    )


def train_block_labeller(
    pages: Sequence[str], n_layouts: int, steps: int
) -> BlockLabeller:
    """Train a block labeller locally on a collected sample of pages."""
    examples = [label_from_markup(extract_blocks(html)) for html in pages]
    words_per_page = _LAYOUT_WORDS // max(len(pages), 1)
    texts = (" ".join(block.text for block in blocks) for blocks, _ in examples)
    generator = LayoutGenerator(
        [word for text in texts for word in text.split()[:words_per_page]]
    )
    examples = [
        example for example in examples if 0 < len(example[0]) <= _MAX_EXAMPLE_LENGTH
    ]
    batches = _training_batches(
        examples, [generator.example() for _ in range(n_layouts)]
    )
    network = BiLstm.untrained(
        PATH_BITS + _WORD_BUCKETS + _SHAPE_MEASURES, _HIDDEN_SIZE
    )
    return BlockLabeller(train(network, batches, steps))


def block_features(
    page_blocks: Sequence[Sequence[Block]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per block, and the row offsets of the pages."""
    blocks = [block for page in page_blocks for block in page]
    texts, paths, link_ratio, closed, opened = zip(*blocks) if blocks else [()] * 5
    path_bits = np.array(paths, np.int64)[:, None] >> np.arange(PATH_BITS) & 1

    words = split_normalised_words(pa.array(texts, pa.string()))
    buckets = (words.hashes() % _WORD_BUCKETS).astype(np.int64)
    flat_idx = ragged.parent_indices(words.offsets) * _WORD_BUCKETS + buckets
    counts = np.bincount(flat_idx, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    lengths = np.diff(words.offsets)

    is_sentence = [text.endswith((".", "!", "?", "。")) for text in texts]
    shape = [
        np.log1p(lengths) / 2 - 1,
        link_ratio,
        is_sentence,
        np.log1p(closed),
        np.log1p(opened),
    ]
    features = np.column_stack([path_bits, counts / lengths.clip(1)[:, None], *shape])
    offsets = ragged.lengths_to_offsets(np.array([len(page) for page in page_blocks]))
    return features.clip(max=2).astype(np.float32), offsets


def _training_batches(
    sampled: list[Example], synthetic: list[Example]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches indefinitely, reserving a third of each for sampled pages if there are any.

    Dropout is applied to the hashed features to avoid overfitting to any site's vocabulary.
    """
    examples = sampled + synthetic
    chunks = [examples[start : start + 100] for start in range(0, len(examples), 100)]
    features = np.concatenate(
        [block_features([page for page, _ in chunk])[0] for chunk in chunks]
    )
    labels = np.concatenate([labels for _, labels in examples])
    lengths = np.array([len(blocks) for blocks, _ in examples])
    offsets = ragged.lengths_to_offsets(lengths)
    rng = np.random.default_rng(0)
    while True:
        page_idx = rng.integers(len(examples), size=_BATCH_PAGES)
        page_idx[::3] %= len(sampled) or len(examples)
        row_idx = ragged.concat_ranges(offsets[page_idx], lengths[page_idx])
        batch = features[row_idx]
        batch[:, _HASHED_FEATURES] *= rng.random((len(row_idx), 1)) < 0.5
        yield batch, ragged.lengths_to_offsets(lengths[page_idx]), labels[row_idx]
