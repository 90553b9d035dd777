"""Main content extraction from web pages with a recurrent block labeller.

Each page is parsed into a sequence of leaf blocks. A bidirectional LSTM over their tag paths and
hashed words classifies each block as article or boilerplate, using the whole page as context.
"""

from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewood.llm import lstm
from gradewood.llm.columns import text_or_empty
from gradewood.llm.html_blocks import (
    PATH_BITS,
    BOILERPLATE_MASK,
    Block,
    vectorise_blocks,
    extract_text_blocks,
)
from gradewood.llm.page_layouts import SyntheticPageGenerator
from gradewood.llm.words import iter_text_slices

LabelledPage = tuple[list[Block], list[bool]]


@dataclass(frozen=True)
class BlockLabeller:
    """A fitted block labeller. Its weights take about 130 KB regardless of the training data."""

    weights: lstm.Weights

    @classmethod
    def fit(
        cls,
        pages: list[LabelledPage],
        hidden_size: int = 24,
        epochs: int = 8,
        seed: int = 42,
    ) -> "BlockLabeller":
        """Train on pages with labelled blocks."""
        examples = [
            (vectorise_blocks(blocks), np.array(labels))
            for blocks, labels in pages
            if blocks
        ]
        return cls(lstm.train(examples, hidden_size, epochs, seed))

    @classmethod
    def fit_unlabelled(
        cls,
        pages: DataFrame,
        sample_size: int = 200,
        max_page_bytes: int = 2**17,
        n_synthetic_pages: int = 3200,
        seed: int = 42,
    ) -> "BlockLabeller":
        """Train on an unlabelled crawl, which may be empty.

        Sampled pages with an ``<article>`` are weakly labelled from their markup. Words from the
        sample are also used to generate ``n_synthetic_pages`` pages with known labels.

        Args:
            sample_size: maximum number of pages to collect to the driver.
            max_page_bytes: maximum size of a sampled page.
        """
        sample_key = F.pmod(F.xxhash64(F.lit(seed), "html"), F.lit(2**40)) / 2**40
        candidates = pages.filter(sample_key * pages.count() < 4 * sample_size)
        sample = (
            candidates.filter(F.octet_length("html") <= max_page_bytes)
            .select("html")
            .distinct()
        )
        sample = (
            sample.orderBy(sample_key)
            .limit(sample_size)
            .select(F.make_valid_utf8("html"))
        )
        sample = [extract_text_blocks(html) for (html,) in sample.collect()]

        labelled = [
            (blocks, [_is_article_block(block) for block in blocks])
            for blocks in sample
        ]
        labelled = [(blocks, labels) for blocks, labels in labelled if any(labels)]
        words = [
            word for blocks in sample for block in blocks for word in block.text.split()
        ]
        generator = SyntheticPageGenerator(words, seed)
        labelled += [generator.labelled_blocks() for _ in range(n_synthetic_pages)]
        return cls.fit(labelled, seed=seed)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Extract the main ``text`` from each full ``html`` page, in one pass without a shuffle.

        Article blocks are joined with a space in page order, with character references decoded and
        runs of ASCII whitespace collapsed to one space. Malformed markup is parsed on a best-effort
        basis. Pages that are null, empty or have no article yield an empty string. An existing
        ``text`` column is overwritten; all others pass through unread. All rows are preserved,
        including duplicates.
        """

        @F.arrow_udf("string")
        def extract_main_text(pages: pa.Array) -> pa.Array:
            texts = [
                self.main_texts(pages[part].to_pylist())
                for part in iter_text_slices(pages)
            ]
            return pa.array([text for part in texts for text in part], pa.string())

        return pages.withColumn(
            "text", extract_main_text(F.make_valid_utf8(text_or_empty("html")))
        )

    def main_texts(self, pages: list[str]) -> list[str]:
        """Extract the main text of a small list of pages, labelling them as one batch."""
        pages = [extract_text_blocks(html) for html in pages]
        labels = iter(self.label(pages))
        articles = (
            compress(blocks, list(islice(labels, len(blocks)))) for blocks in pages
        )
        return [" ".join(block.text for block in article) for article in articles]

    def label(self, pages: list[list[Block]]) -> list[bool]:
        """Predict whether each block is article content, as a flat list across all pages."""
        blocks = [block for page in pages for block in page]
        if not blocks:
            return []
        lengths = np.array([len(page) for page in pages])
        return (
            lstm.compute_logits(self.weights, vectorise_blocks(blocks), lengths) > 0
        ).tolist()


def _is_article_block(block: Block) -> bool:
    """Return whether a block is inside an article and outside any boilerplate element.

    Headers count as boilerplate unless the block is a headline.
    """
    header_mask = PATH_BITS["header"] | PATH_BITS["header cue"]
    allowed = header_mask if block.path & PATH_BITS["headline"] else 0
    return (
        bool(block.path & PATH_BITS["article"])
        and not block.path & BOILERPLATE_MASK & ~allowed
    )
