"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier scores each block with the log odds that it is content. The score sets the capacity of an edge from the
source if positive, or to the sink if negative. Adjacent and sibling blocks are connected by edges whose weight
decreases with tree distance. The source side of the minimum cut is the article, so a short line between paragraphs
is kept and an isolated paragraph among links is dropped. Extraction requires no shuffle.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.llm.columns import PassthroughColumns, map_texts, sanitize_text
from flowtable.llm.html_blocks import Block, Element, Page
from flowtable.llm.html_features import BlockFeatures, extract_block_features
from flowtable.llm.min_cut import solve_min_cut

# Log odds per unit of each feature. Training starts from these weights and is regularised towards them.
PRIOR_WEIGHTS = BlockFeatures(
    constant=-3.0,
    length=0.35,
    links=-8.0,
    sentence=0.7,
    headline=3.0,
    notice=-1.5,
    central=4.5,
    listed=-6.0,
)

_REGULARIZATION_STRENGTH = 0.1
_FIT_ITERATIONS = 20
_LOG_ODDS_BY_MARKUP_LABEL = {-1: -20.0, 0: 0.0, 1: 3.0}
# Cost of cutting the edge between two blocks, indexed by the distance to their lowest common ancestor.
_EDGE_WEIGHT_BY_DISTANCE = (2.0, 1.5, 0.6, 0.3)
_CAPACITY_SCALE = 1000


def fit_block_weights(
    pages: DataFrame, sample_pages: int = 2000, html: str = "html"
) -> BlockFeatures:
    """Fit the logistic regression block classifier to a corpus, using weak labels derived from the markup.

    Blocks inside an article element are positive examples, and those in menus, footers, ads and similar are negative.
    The model learns from block features, so it generalises to pages without such markup. Examples come from a
    hash-based sample of at most ``sample_pages`` distinct pages. If there are no examples, the prior is returned.
    """
    hashed_df = pages.select(sanitize_text(html).alias("html")).withColumn(
        "draw", F.xxhash64("html") / 2.0**64 + 0.5
    )
    candidates_df = hashed_df.filter(
        F.col("draw") * pages.count() <= sample_pages
    ).dropDuplicates(["draw"])
    sample_df = candidates_df.orderBy("draw").limit(sample_pages).select("html")
    schema = ", ".join(
        f"{name} double" for name in (*BlockFeatures._fields, "is_content", "n")
    )
    examples = (
        sample_df.mapInArrow(_count_examples, schema)
        .groupBy(*BlockFeatures._fields, "is_content")
        .sum("n")
        .collect()
    )
    if not examples:
        return PRIOR_WEIGHTS

    data = np.array(sorted(examples))
    prior = np.array(PRIOR_WEIGHTS)
    features = data[:, :-2]
    labels = data[:, -2]
    sample_weights = data[:, -1] / data[:, -1].sum()
    weights = prior
    # Using an upper bound on the Hessian guarantees that every step reduces the loss.
    hessian_bound = (
        features.T * sample_weights
    ) @ features / 4 + _REGULARIZATION_STRENGTH * np.eye(len(prior))
    for _ in range(_FIT_ITERATIONS):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        gradient = features.T @ (sample_weights * errors) + _REGULARIZATION_STRENGTH * (
            weights - prior
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return BlockFeatures(*weights.tolist())


def extract_main_text(
    pages: DataFrame,
    weights: BlockFeatures = PRIOR_WEIGHTS,
    html: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract the article of each input row into a ``text`` column, with one line per block in document order.

    HTML entities are decoded and whitespace within a block is collapsed to one space. Malformed markup is parsed on a
    best-effort basis. Null, empty and boilerplate-only pages yield an empty string. A block is excluded if both labels
    have the same cost. Pages are never truncated, duplicate rows are preserved, and empty input gives empty output.
    Columns outside ``keep`` are ignored regardless of their names.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page_html, weights) for page_html in batch.to_pylist()],
            pa.string(),
        )

    passthrough = PassthroughColumns(keep)
    return passthrough.restore(
        passthrough.select(
            pages, text=map_texts(sanitize_text(html), extract_batch, "string")
        ),
        "text",
    )


def extract_page_text(html: str, weights: BlockFeatures = PRIOR_WEIGHTS) -> str:
    """Extract the article text from a single page."""
    page, scores = Page(html), []
    for features, label in extract_block_features(page):
        log_odds = (
            sum(weight * value for weight, value in zip(weights, features))
            + _LOG_ODDS_BY_MARKUP_LABEL[label]
        )
        scores.append(round(_CAPACITY_SCALE * log_odds))
    content_mask = solve_min_cut(scores, _build_block_edges(page.blocks))
    return "\n".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges linking each block to its predecessor and to the last block with the same tag and parent."""
    last_sibling_index = {}
    line_counts = Counter(block.element for block in blocks)
    for index, block in enumerate(blocks):
        element = block.element
        for prev_index in {
            index - 1,
            last_sibling_index.get((element.parent, element.tag), -1),
        } - {-1}:
            other = blocks[prev_index].element
            # Lines of a multi-line element count as one level below that element.
            distance = _tree_distance(element, other) + (
                element is not other and line_counts[element] + line_counts[other] > 2
            )
            if distance < len(_EDGE_WEIGHT_BY_DISTANCE):
                yield prev_index, index, round(
                    _CAPACITY_SCALE * _EDGE_WEIGHT_BY_DISTANCE[distance]
                )
        last_sibling_index[element.parent, element.tag] = index


def _tree_distance(a: Element, b: Element) -> int:
    ancestor_a, ancestor_b, distance = a, b, 0
    while distance < len(_EDGE_WEIGHT_BY_DISTANCE) and not (
        ancestor_a.contains(b) and ancestor_b.contains(a)
    ):
        ancestor_a = ancestor_a.parent or ancestor_a
        ancestor_b = ancestor_b.parent or ancestor_b
        distance = distance + 1
    return distance


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter(
        (*features, float(label > 0))
        for batch in batches
        for page_html in batch["html"]
        for features, label in extract_block_features(Page(page_html.as_py()))
        if label
    )
    if counts:
        columns = np.array([(*example, count) for example, count in counts.items()]).T
        yield pa.record_batch(
            dict(zip((*BlockFeatures._fields, "is_content", "n"), columns))
        )
