"""Kernels that align pages with their layout's sample page, first to vote on its template, then to extract content."""

import json
from collections import Counter, defaultdict
from collections.abc import Container, Iterator
from functools import lru_cache
from itertools import count, takewhile

import pyarrow as pa
from xxhash import xxh64_hexdigest, xxh64_intdigest

from goldpan.llm.kernels.dom import (
    COMMENT_WORDS,
    Node,
    align_trees,
    name_words,
    parse_html,
)

# Limits on a sample tree's node count, depth, and children kept at each end of a node, so that alignment is linear in
# page size. Sample texts outside the truncated tree ("loose" texts) are matched by label path and digest instead.
MAX_SAMPLE_NODES = 1000
MAX_SAMPLE_DEPTH = 100
MAX_SAMPLE_CHILDREN = 12

# Body text elements. Duplicates of an article share these even though they are not part of the template.
PROSE_TAGS = frozenset(
    "#text blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)

# Elements that label the content after them, container elements, and elements that mark the main content.
_LABEL_TAGS = frozenset("caption dt h2 h3 h4 h5 h6 th".split())
_CONTAINER_TAGS = frozenset("center div dl ol section table ul".split())
_MAIN_CONTENT_TAGS = ("article", "main")

# Keywords in a short caption that mark its container as boilerplate.
_CAPTION_WORDS = COMMENT_WORDS | {"advertisement", "readers", "sponsored"}

VOTES_SCHEMA = pa.schema(
    [
        ("host", pa.string()),
        ("layout", pa.int64()),
        ("node", pa.int32()),
        ("is_prose", pa.bool_()),
    ]
    + [(name, pa.int64()) for name in ("aligned", "same", "chosen", "witnesses")]
)


class OutlineHasher:
    """Maps each page to the sorted hashes of its outline paths."""

    def __call__(self, pages: pa.Array) -> pa.Array:
        outlines = (_extract_outline(parse_html(page.as_py())) for page in pages)
        hashes = [
            sorted(xxh64_intdigest(" ".join(path).encode()) - 2**63 for path in paths)
            for paths in outlines
        ]
        return pa.array(hashes, pa.list_(pa.int64()))


class SampleSerializer:
    """Serializes each page as a pair of JSON lists.

    The first holds the tree's nodes in breadth-first order as (parent index, tag, label, text digest). The second
    holds all remaining texts as (path hash, tag, digests).
    """

    def __call__(self, pages: pa.Array) -> pa.Array:
        return pa.array(
            [self._nodes(parse_html(page.as_py())) for page in pages], pa.string()
        )

    def _nodes(self, root: Node) -> str:
        queue, depths = [(-1, root)], {-1: 0}
        for node_id, (parent_id, node) in enumerate(queue):
            depths[node_id] = depths[parent_id] + 1
            children = (
                node.children[:MAX_SAMPLE_CHILDREN]
                + node.children[MAX_SAMPLE_CHILDREN:][-MAX_SAMPLE_CHILDREN:]
            )
            if depths[node_id] < MAX_SAMPLE_DEPTH:
                queue += [
                    (node_id, child)
                    for child in children[: MAX_SAMPLE_NODES - len(queue)]
                ]
        tree_nodes = {node for _, node in queue}
        loose_texts = defaultdict(set)
        for node, path in _hash_text_paths(root).items():
            if node not in tree_nodes:
                loose_texts[path, node.tag].add(_digest(node.text))
        tree = [
            (parent_id, node.tag, node.label, _digest(node.text))
            for parent_id, node in queue
        ]
        return json.dumps(
            [
                tree,
                [
                    (*location, sorted(digests))
                    for location, digests in loose_texts.items()
                ],
            ]
        )


class SampleTree:
    """A sample page's tree, with texts replaced by digests.

    ``loose`` holds the node IDs of the texts outside the tree, keyed by (path hash, tag) and then by digest.
    """

    def __init__(self, sample_json: str):
        tree, loose_texts = json.loads(sample_json)
        self.nodes: list[Node] = []
        for parent_id, tag, label, digest in tree:
            self.nodes.append(Node(tag, label, text=digest))
            if parent_id >= 0:
                self.nodes[parent_id].children.append(self.nodes[-1])
        self.numbers = {node: node_id for node_id, node in enumerate(self.nodes)}
        id_counter = count(len(self.nodes))
        self.loose = {
            (path, tag): dict(zip(digests, id_counter))
            for path, tag, digests in loose_texts
        }


class AlignedPage:
    """A page aligned with its layout's sample, if there is one.

    ``partners`` maps aligned nodes to their sample node IDs, and ``loose`` does the same for nodes that match a loose
    text. ``places`` holds the (path hash, tag) locations at which the page was compared with loose texts.
    """

    def __init__(self, html: str, sample: SampleTree | None):
        self.root, self.sample = parse_html(html), sample
        self.texts = {node: node.text for node in self.root.walk() if node.text}
        for node in self.texts:
            node.text = _digest(node.text)
        self.partners: dict[Node, int] = {}
        self.same: set[Node] = set()
        self.loose: dict[Node, int] = {}
        self.places: set[tuple[int, str]] = set()
        if sample:
            pairs = align_trees(self.root, sample.nodes[0])
            self.partners = {
                node: sample.numbers[sample_node] for node, sample_node in pairs
            }
            self.same = {
                node
                for node, sample_node in pairs
                if node.text and node.text == sample_node.text
            }
        if sample and sample.loose:
            for node, path in _hash_text_paths(self.root).items():
                if ids_by_digest := sample.loose.get((path, node.tag)):
                    self.places.add((path, node.tag))
                    if node.text in ids_by_digest:
                        self.loose[node] = ids_by_digest[node.text]


class ContentExtractor:
    """Extracts a page's main content, given the nodes whose text is constant across pages.

    ``weights`` holds the length of the non-constant, non-link text under each node. Blocks whose markup suggests
    boilerplate are pruned from the tree on construction, unless they contain the article.
    """

    def __init__(self, page: AlignedPage, constant_nodes: set[Node]):
        self.root = page.root
        self._texts = page.texts
        self._constant = constant_nodes
        nodes = list(self.root.walk())
        if flagged := {
            node
            for node in nodes
            if node.is_apart or node.hint in ("suspect", "remarks")
        }:
            self._weigh(nodes, flagged)
            flagged.difference_update(self._way_to_article(nodes, flagged))
            nodes = list(self.root.walk(flagged))
            for node in nodes:
                if not flagged.isdisjoint(node.children):
                    node.children = [
                        child for child in node.children if child not in flagged
                    ]
        self._articles = [node for node in nodes if node.tag == "article"]
        self._weigh(nodes, ())

    def main_block(self) -> Node:
        """Return the ``<article>`` element, or else the smallest block with most of the weight or the headline's text.

        Ties between articles or blocks with headlines go to the first. Other tied blocks are extracted together.
        """
        weights = self.weights
        h1_weights = self._headlines

        def select_best(
            blocks: list[Node], total: int, min_fraction: float
        ) -> Node | None:
            large = [block for block in blocks if 4 * weights[block] >= total]
            titled = [
                block
                for block in large
                if h1_weights[block]
                and 4 * (weights[block] - h1_weights[block]) >= total
            ]
            dominant = [
                block for block in large if weights[block] >= min_fraction * total
            ]
            return max(titled or dominant, key=weights.get, default=None)

        if block := next(filter(h1_weights.get, self._articles), None) or select_best(
            self._articles, weights[self.root], 0.25
        ):
            return block
        block = next(
            (node for node in self.root.walk() if node.tag == "main"), self.root
        )
        while weights[block] and not self._has_running_text(block):
            best = select_best(block.children, weights[block], 0.6)
            if best is None or h1_weights[block] and not h1_weights[best]:
                break
            # Sibling sections, or siblings with the same class, belong to the same article.
            peers = [
                child
                for child in block.children
                if child.label == best.label != best.tag or child.tag == "section"
            ]
            if best in peers and sum(weights[child] > 0 for child in peers) > 1:
                break
            block = best
        return block

    def has_own_article(self) -> bool:
        """Return whether any text remains in the ``<article>`` elements, or anywhere on the page if it has none."""
        return any(map(self.weights.get, self._articles or [self.root]))

    def fixtures(self, block: Node) -> set[Node]:
        """Return a block's boilerplate candidates: descendants without prose that have a hint or are link-heavy.

        They count as boilerplate only if they also appear on other pages.
        """
        has_prose = {}
        for node in reversed(list(block.walk())):
            has_prose[node] = node.tag in PROSE_TAGS or any(
                map(has_prose.get, node.children)
            )
        return {
            node
            for node, prose in has_prose.items()
            if not prose and (node.hint or _is_link_heavy(node))
        } - {block}

    def content(self, block: Node, template_nodes: set[Node]) -> str:
        """Return a block's variable text and the constant headings within it.

        Boilerplate candidates that are in ``template_nodes`` are excluded.
        """
        excluded = {node for node in block.walk() if node.hint and _is_link_heavy(node)}
        excluded.update(template_nodes and template_nodes & self.fixtures(block))
        excluded.update(filter(self._has_furniture_caption, block.children))
        if block.tag not in _MAIN_CONTENT_TAGS and (
            block is self.root or not self._has_running_text(block)
        ):
            # This block contains more than the article, so trim leading and trailing zero-weight, non-prose children.
            for children in (block.children, reversed(block.children)):
                excluded.update(
                    takewhile(
                        lambda child: not self.weights[child]
                        and child.tag not in PROSE_TAGS,
                        children,
                    )
                )
        texts, labels = [], []
        for node in filter(self._texts.__contains__, block.walk(excluded - {block})):
            if node not in self._constant:
                texts += [*labels, self._texts[node]]
            labels = (
                [*labels, self._texts[node]]
                if texts and node in self._constant and node.tag in _LABEL_TAGS
                else []
            )
        return " ".join(texts)

    def _weigh(self, nodes: list[Node], excluded: Container[Node]) -> None:
        """Count each node's non-constant, non-link characters. ``excluded`` nodes do not add to their ancestors."""
        self.weights, self._headlines = weights, h1_weights = {}, {}
        for node in reversed(nodes):
            if node.text:
                weights[node], h1_weights[node] = (
                    0 if node in self._constant else node.size - node.linked
                ), 0
            else:
                children = [child for child in node.children if child not in excluded]
                weights[node], h1_weights[node] = sum(map(weights.get, children)), sum(
                    map(h1_weights.get, children)
                )
            if node.tag == "h1":
                h1_weights[node] = weights[node]

    def _way_to_article(self, nodes: list[Node], flagged: set[Node]) -> Iterator[Node]:
        """Yield the block most likely to be the article, followed by its ancestors.

        Some sites wrap the whole page in a form, or in an element named after the sidebar next to the article.
        """
        parents = {}
        hints = {self.root: frozenset()}
        scores = {}
        for node in nodes:
            for child in node.children:
                parents[child], hints[child] = node, (
                    hints[node] | {child.hint} if child in flagged else hints[node]
                )
            if node.tag not in _MAIN_CONTENT_TAGS and node not in flagged:
                continue
            weight = self.weights[node]
            has_title = self._headlines[node] > 0
            has_main_tag = node.tag in _MAIN_CONTENT_TAGS
            is_strong_match = (
                node.tag == "article"
                and has_title
                or node.tag == "main"
                and bool(hints[node])
            )
            may_wrap = has_main_tag or has_title or node.is_apart or node.tag == "form"
            is_dominant = (
                may_wrap
                and weight > self.weights[self.root]
                and (has_title or "remarks" not in hints[node])
            )
            if weight and (
                is_strong_match
                or is_dominant
                or node.tag == "article"
                and not hints[node]
            ):
                scores[node] = is_strong_match, has_main_tag, not hints[node], weight
        node = max(scores, key=scores.get, default=None)
        while node:
            yield node
            node = parents.get(node)

    def _has_running_text(self, block: Node) -> bool:
        """Return whether a block directly contains prose. Ignore table cells, which legacy pages use for layout."""
        return any(
            self.weights[child]
            for child in block.children
            if child.tag in PROSE_TAGS - {"td", "th"}
        )

    def _has_furniture_caption(self, container: Node) -> bool:
        caption = next((node for node in container.walk() if node.text), None)
        words = name_words(self._texts[caption]) if caption in self._constant else []
        return len(words) <= 3 and not _CAPTION_WORDS.isdisjoint(words)


def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each sample node, count the pages in a batch that align with it, repeat it, or use it as their main block.

    A page repeats a node if it has the same text there, or a boilerplate candidate (see ``fixtures``). Pages whose
    article equals the sample's are duplicates and are skipped, since they say nothing about the template.
    ``witnesses`` is a bitmap of the article hashes of the pages that repeat a node (of all voting pages, for the root),
    so duplicates count only once in it. A page aligns with a loose text if it has any text at the same path.
    """
    for batch, pages in _parse_pages(batches):
        votes = defaultdict(lambda: [0, 0, 0, 0])
        location_counts = Counter()
        for host, layout, page in zip(
            batch["host"].to_pylist(), batch["layout"].to_pylist(), pages
        ):
            extractor = ContentExtractor(page, page.same.union(page.loose))
            if page.partners and extractor.has_own_article():
                main_block = extractor.main_block()
                repeated = page.same | extractor.fixtures(main_block)
                article_bit = (
                    1
                    << int(
                        _digest(
                            " ".join(["", *(node.text for node in main_block.walk())])
                        ),
                        16,
                    )
                    % 63
                )
                for node, node_id in page.partners.items():
                    counts = votes[host, layout, node_id, node.tag in PROSE_TAGS]
                    counts[0] += 1
                    counts[1] += node in repeated
                    counts[2] += node is main_block
                    counts[3] |= article_bit * (node in repeated or node is page.root)
                for node_id, tag in {
                    node_id: node.tag for node, node_id in page.loose.items()
                }.items():
                    counts = votes[host, layout, node_id, tag in PROSE_TAGS]
                    counts[1] += 1
                    counts[3] |= article_bit
                location_counts.update(
                    (host, layout, page.sample, *location) for location in page.places
                )
        for (host, layout, sample, path, tag), n_pages in location_counts.items():
            for node_id in sample.loose[path, tag].values():
                votes[host, layout, node_id, tag in PROSE_TAGS][0] += n_pages
        if votes:
            yield pa.record_batch(
                [*map(list, zip(*votes)), *map(list, zip(*votes.values()))],
                VOTES_SCHEMA,
            )


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's ``page_id``, ``url`` and the ``text`` in its layout's ``slot``, without ``template`` nodes."""
    for batch, pages in _parse_pages(batches):
        texts = []
        for template, slot, page in zip(
            batch["template"], batch["slot"].to_pylist(), pages
        ):
            template_ids = set(template.as_py() or ())
            template_nodes = {
                node
                for node, node_id in page.partners.items()
                if node_id in template_ids
            }
            loose_nodes = {
                node for node, node_id in page.loose.items() if node_id in template_ids
            }
            extractor = ContentExtractor(page, template_nodes & page.same | loose_nodes)
            slots = (
                node
                for node, node_id in page.partners.items()
                if node_id == slot and extractor.weights.get(node)
            )
            texts.append(
                extractor.content(
                    next(slots, None) or extractor.main_block(), template_nodes
                )
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _parse_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[AlignedPage]]]:
    load_sample = lru_cache(256)(SampleTree)
    for batch in batches:
        rows = zip(batch["html"], batch["sample"])
        yield batch, (
            AlignedPage(
                html.as_py(), load_sample(tree.as_py()) if tree.is_valid else None
            )
            for html, tree in rows
        )


def _is_link_heavy(node: Node) -> bool:
    return node.tag in _CONTAINER_TAGS and node.linked > 0.7 * node.size


def _extract_outline(root: Node) -> set[tuple[str, ...]]:
    """Return the label paths in the top three levels of the tree, which are used to distinguish layouts."""
    paths, level = {()}, [((), root)]
    for _ in range(3):
        level = [
            ((*path, child.label), child)
            for path, node in level
            for child in node.children
        ]
        level = [(path, node) for path, node in level if node.hint != "remarks"]
        paths.update(path for path, _ in level)
    return paths


def _hash_text_paths(root: Node) -> dict[Node, int]:
    """Map each node that contains text to a hash of its label path from the root."""
    paths = {root: 0}
    for node in root.walk():
        for child in node.children:
            paths[child] = xxh64_intdigest(child.label.encode(), paths[node])
    return {node: path for node, path in paths.items() if node.text}


def _digest(text: str) -> str:
    return text and xxh64_hexdigest(text.encode())
