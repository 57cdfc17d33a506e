"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The pages of each host are merged into one tree. A node whose presentation and content are evenly distributed across
pages (high entropy) belongs to the site template, while a node that varies between pages is important. Each page is
then matched against the tree and its low-importance subtrees are pruned.

Entropy cannot detect ads or reader comments, which also vary between pages, and gives no signal for single-page
hosts. A node's importance is therefore also weighted by its markup: tags and names, link density, and whether it is
inside the article.

Trees are merged by aggregation, so a host may have any number of pages.
"""

from __future__ import annotations

import re
from collections import ChainMap, Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from xxhash import xxh3_64_intdigest

from duewatch.llm.batches import iter_text_chunks
from duewatch.llm.corpus import empty_if_null, stage_to_scratch
from duewatch.llm.dom import Node, Page
from duewatch.operators.joins import skew_join
from duewatch.operators.sizing import ensure_parallelism

CHUNK_BYTES = 4 << 20
# For a node with `n` distinct styles, presentation is weighted by 1 - ATTENUATION ** n.
ATTENUATION = 0.9
OUTSIDE_ARTICLE_FACTOR = 0.25
PHRASE_PATTERN = re.compile(r"[^\W\d][^.!?:|·•\n0-9]*")
TREE_ENTRY_FIELDS = ("node", "importance", "chars")


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Build each host's style tree: `site`, `node`, `pages`, `styles`, mean `chars`, and importance from 0 to 1.

    `presentation` and `content` are one minus the mean entropy of a node's styles and phrases across the host's pages;
    `importance` combines them. `site_pages` is the host's page count. Nodes that appear on only one page are not part
    of the template and are excluded; all other nodes are kept.
    """
    pages_with_site = _with_site(pages).dropna(subset="site").select("site", "text")
    features = pages_with_site.mapInArrow(
        _count_node_features,
        "site long, node long, feature long, length long, pages long",
    )
    feature_counts = features.groupBy("site", "node", "feature", "length").agg(
        F.sum("pages").alias("pages")
    )

    # A feature distributed uniformly over n pages has entropy log n.
    style_page_count = F.when(F.col("length") == 0, F.col("pages"))
    entropy = F.log("pages")
    chars = F.col("length") * F.col("pages")
    nodes = feature_counts.groupBy("site", "node").agg(
        F.sum(style_page_count).alias("pages"),
        F.count(style_page_count).alias("styles"),
        (F.sum(chars) / F.sum(style_page_count)).alias("chars"),
        (F.sum(style_page_count * entropy) / F.sum(style_page_count)).alias(
            "presentation"
        ),
        F.zeroifnull(F.try_divide(F.sum(chars * entropy), F.sum(chars))).alias(
            "content"
        ),
    )
    shared_nodes = stage_to_scratch(nodes.filter(F.col("pages") > 1), "style-nodes")
    roots = shared_nodes.filter(F.col("node") == F.col("site")).select(
        "site", F.col("pages").alias("site_pages")
    )
    trees = skew_join(shared_nodes, roots, ["site"])
    trees = trees.withColumns(
        {
            name: 1 - F.col(name) / F.log1p("site_pages")
            for name in ("presentation", "content")
        }
    )
    weighted_presentation = (1 - F.pow(ATTENUATION, "styles")) * F.col("presentation")
    # Round so that floating-point summation order doesn't affect tie-breaking.
    importance = F.round(
        F.col("content") + (1 - F.col("content")) * weighted_presentation, 6
    )
    return trees.withColumn("importance", importance)


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame,
    threshold: float = 0.5,
    min_page_share: float = 0.05,
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each input row, with character references decoded.

    A subtree is pruned if its importance is below `threshold` times that of the page's highest-weight node (the first
    on a tie), so even a page duplicated many times on its host keeps its article. Pages are never truncated; null or
    empty HTML gives empty text. A page without a host is scored on its markup alone. Null ids pass through, other
    columns are ignored, and empty input gives an empty result.

    `min_page_share` affects only the query plan, not the result. Nodes on at least that fraction of a host's pages are
    collected into one row and joined to all of its pages. That row is at most `1 / min_page_share` times the size of
    the host's average page. Rarer nodes are joined only to the pages that contain them.
    """
    is_common = F.col("pages") >= min_page_share * F.col("site_pages")
    entries = F.collect_list(F.struct(*TREE_ENTRY_FIELDS)).alias("tree")
    common_by_site = stage_to_scratch(
        trees.filter(is_common).groupBy("site").agg(entries), "style-trees"
    )
    rare_nodes = stage_to_scratch(
        trees.filter(~is_common).select("site", *TREE_ENTRY_FIELDS), "rare-nodes"
    )

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            texts = []
            for (page, common_tree), rare_entries in zip(
                _iter_pages_with_trees(chunk), chunk["rare"], strict=True
            ):
                tree = (
                    ChainMap(common_tree, _index_by_node(rare_entries))
                    if rare_entries.is_valid
                    else common_tree
                )
                texts.append(
                    page.text(select_important_nodes(page.nodes, tree, threshold))
                )
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    joined = _with_rare_nodes(_with_site(pages), common_by_site, rare_nodes)
    return skew_join(joined, common_by_site, ["site"], "left").mapInArrow(
        extract, "page_id long, url string, text string"
    )


def select_important_nodes(
    nodes: Sequence[Node], tree: Mapping[int, tuple[float, float]], threshold: float
) -> set[int]:
    """Return the indices of the nodes whose text is kept. `tree` maps node keys to (importance, mean text length)."""
    importance, mean_chars = zip(
        *[tree.get(node.key, (1.0, node.chars)) for node in nodes], strict=True
    )
    boilerplate_flags = _flag_boilerplate(nodes)
    importance = [
        (
            0.0
            if is_boilerplate or not node.chars
            else score * (1 - node.link_chars / node.chars)
        )
        for node, score, is_boilerplate in zip(
            nodes, importance, boilerplate_flags, strict=True
        )
    ]
    mean_weights = [
        score * chars for score, chars in zip(importance, mean_chars, strict=True)
    ]
    in_article = _propagate_flags(
        nodes, _flag_article_roots(nodes, importance, mean_weights)
    )
    importance = [
        score * (1 if in_article[index] else OUTSIDE_ARTICLE_FACTOR)
        for index, score in enumerate(importance)
    ]

    weights = [
        score * node.chars for node, score in zip(nodes, importance, strict=True)
    ]
    main_index = weights.index(max(weights))
    cutoff = threshold * importance[main_index]
    indices = range(len(nodes))
    subtree_weights = _sum_subtrees(nodes, weights)
    subtree_chars = _sum_subtrees(nodes, [node.chars for node in nodes])
    protected = _sum_subtrees(
        nodes,
        [
            i == main_index or (nodes[i].has_title and importance[i] >= cutoff)
            for i in indices
        ],
    )
    is_pruned = _propagate_flags(
        nodes,
        [
            not protected[i] and subtree_weights[i] < cutoff * subtree_chars[i]
            for i in indices
        ],
    )
    return {
        index
        for index, score in enumerate(importance)
        if score > 0 and score >= cutoff and not is_pruned[index]
    }


def _flag_boilerplate(nodes: Sequence[Node]) -> list[bool]:
    """Flag nodes inside boilerplate. A form or named wrapper containing the title and most of the text is exempt."""
    subtree_chars = _sum_subtrees(nodes, [node.chars for node in nodes])
    title_counts = _sum_subtrees(
        nodes, [node.has_title or node.signature.startswith("main") for node in nodes]
    )
    wraps_page = [
        n_titles == title_counts[0] > 0 and 2 * n_chars > subtree_chars[0]
        for n_titles, n_chars in zip(title_counts, subtree_chars, strict=True)
    ]
    return _propagate_flags(
        nodes,
        [
            node.is_furniture and not is_wrapper
            for node, is_wrapper in zip(nodes, wraps_page, strict=True)
        ],
    )


def _flag_article_roots(
    nodes: Sequence[Node], importance: Sequence[float], weights: Sequence[float]
) -> list[bool]:
    """Flag the nodes marked up as the article, unless they are only teasers relative to the rest of the page's text.

    Falls back to the smallest subtree that contains most of the important text and the title (or the highest-weight
    node if there is no title). A node with similar siblings is treated as a section, not as the article root.
    """
    subtree_weights = _sum_subtrees(nodes, weights)
    article_flags = [
        node.is_article and subtree_weights[index] > 0
        for index, node in enumerate(nodes)
    ]
    title_indices = [
        index
        for index, node in enumerate(nodes)
        if node.has_title and 2 * importance[index] > max(importance)
    ]
    in_article = _propagate_flags(nodes, article_flags)
    article_weight = sum(
        weight
        for weight, is_inside in zip(weights, in_article, strict=True)
        if is_inside
    )
    if any(in_article[title_index] for title_index in title_indices):
        return article_flags
    if article_weight > OUTSIDE_ARTICLE_FACTOR * subtree_weights[0]:
        return [
            is_article or index in title_indices[:1]
            for index, is_article in enumerate(article_flags)
        ]
    index = title_indices[0] if title_indices else weights.index(max(weights))
    while index and (
        2 * subtree_weights[index] <= subtree_weights[0]
        or _has_similar_siblings(nodes, index)
    ):
        index = nodes[index].parent
    return [i == index for i in range(len(nodes))]


def _has_similar_siblings(nodes: Sequence[Node], index: int) -> bool:
    return nodes[nodes[index].parent].children[nodes[index].signature] > 1


def _sum_subtrees(nodes: Sequence[Node], values: Sequence[float]) -> list[float]:
    sums = list(values)
    for index in range(len(nodes) - 1, 0, -1):
        sums[nodes[index].parent] += sums[index]
    return sums


def _propagate_flags(nodes: Sequence[Node], flags: Sequence[bool]) -> list[bool]:
    flags = list(flags)
    for index, node in enumerate(nodes):
        flags[index] = flags[index] or flags[node.parent]
    return flags


def _with_rare_nodes(
    pages: DataFrame, common_by_site: DataFrame, rare_nodes: DataFrame
) -> DataFrame:
    """Add a `rare` column with each page's entries from `rare_nodes`, or null if it has none.

    Page ids may be duplicated or null, so the join key uses a digest of the HTML instead.
    """
    if rare_nodes.isEmpty():
        return pages.withColumn(
            "rare",
            F.lit(None).cast(ArrayType(rare_nodes.select(*TREE_ENTRY_FIELDS).schema)),
        )
    pages = pages.withColumn("digest", F.unhex(F.sha2("text", 256)))
    candidate_pages = skew_join(
        pages.select("site", "digest", "text"),
        rare_nodes.select("site").distinct(),
        ["site"],
    )
    candidate_pages = skew_join(candidate_pages, common_by_site, ["site"], "left")
    missing_nodes = stage_to_scratch(
        candidate_pages.mapInArrow(
            _find_missing_nodes, "site long, digest binary, nodes array<long>"
        ),
        "page-nodes",
    )
    matched_nodes = skew_join(
        missing_nodes.select("site", "digest", F.explode("nodes").alias("node")),
        rare_nodes,
        ["site", "node"],
    )
    rare_by_page = matched_nodes.groupBy("site", "digest").agg(
        F.collect_set(F.struct(*TREE_ENTRY_FIELDS)).alias("rare")
    )
    return skew_join(
        pages, stage_to_scratch(rare_by_page, "page-trees"), ["site", "digest"], "left"
    ).drop("digest")


def _find_missing_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the pages that have nodes missing from their `tree`, along with the missing node keys."""
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        missing_keys = [
            [node.key for node in page.nodes if node.key not in tree]
            for page, tree in _iter_pages_with_trees(chunk)
        ]
        rows = chunk.select(["site", "digest"]).append_column(
            "nodes", pa.array(missing_keys, pa.list_(pa.int64()))
        )
        yield rows.filter(pa.array(map(bool, missing_keys), pa.bool_()))


def _iter_pages_with_trees(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[Page, dict[int, tuple[float, float]]]]:
    tree_cache = {}
    for site, html, tree in zip(
        chunk["site"].to_pylist(), _decode_html(chunk), chunk["tree"], strict=True
    ):
        if site not in tree_cache:
            tree_cache[site] = _index_by_node(tree)
        yield Page(html, site or 0), tree_cache[site]


def _index_by_node(entries: pa.ListScalar) -> dict[int, tuple[float, float]]:
    return {
        row["node"]: (row["importance"], row["chars"]) for row in entries.as_py() or ()
    }


def _with_site(pages: DataFrame) -> DataFrame:
    df = ensure_parallelism(
        pages.select(
            F.col("page_id").cast("long"), "url", empty_if_null("html").alias("text")
        )
    )
    return df.withColumn("site", _hash_host(F.col("url")))


def _hash_host(url: Column) -> Column:
    host = F.lower(
        F.regexp_extract(url, r"^(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#]*)", 1)
    )
    return F.when(host != "", F.xxhash64(host))


def _decode_html(chunk: pa.RecordBatch) -> Iterator[str]:
    return (
        html.decode(errors="replace")
        for html in chunk["text"].cast(pa.large_binary()).to_pylist()
    )


def _count_node_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pages on which each node has each style (recorded with length 0) or phrase. Phrases exclude numbers."""
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        page_counts: Counter[tuple[int, int, int, int]] = Counter()
        for site, html in zip(
            chunk["site"].to_pylist(), _decode_html(chunk), strict=True
        ):
            for node in Page(html, site).nodes:
                page_counts[
                    site, node.key, xxh3_64_intdigest(" ".join(node.style)) >> 1, 0
                ] += 1
                phrases = set(PHRASE_PATTERN.findall("".join(node.pieces)))
                page_counts.update(
                    [
                        (site, node.key, xxh3_64_intdigest(phrase) >> 1, len(phrase))
                        for phrase in phrases
                    ]
                )
        columns = [
            pa.array(column, pa.int64())
            for column in (*zip(*page_counts, strict=True), list(page_counts.values()))
        ]
        yield pa.record_batch(columns, ["site", "node", "feature", "length", "pages"])
