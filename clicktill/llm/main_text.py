"""Extract the main text from web pages using per-host consensus on DOM paths.

Scoring a page in isolation is unreliable: a long comment can outscore a short article. Pages on a
site share a template, so the container selected on most of them also applies to the rest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.llm.documents import unique_column_name, with_derived_columns
from clicktill.llm.markup import Block, Container, Outline
from clicktill.llm.words import split_batch, make_text_udf
from clicktill.sources.scratch import materialize_scratch_table

_ARTICLE_TYPE = pa.struct({"text": pa.string(), "content_path": pa.string()})
_MENU_LINK_DENSITY = 0.9
_MIN_MENU_ENTRIES = 3
_HEADLINE_WEIGHT, _CONTENT_WEIGHT = 3, 2
# Fraction of the selected container's score a sibling with no class needs to be a continuation.
_CONTINUATION_SHARE = 0.2
# A container with a headline that outscores the consensus by this factor implies another template.
_OVERRIDE_FACTOR = 6


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info, port or ``www.``, or null if it has none."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def extract_main_text(
    pages_df: DataFrame,
    *,
    min_votes: int = 2,
    min_share: float = 0.2,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's article as ``text`` and its DOM path as ``content_path``.

    In the first pass, each page votes for its best container. A path becomes a consensus path for
    a host with at least ``min_votes`` votes and ``min_share`` of the host's total. The second pass
    extracts each page at the most-voted consensus path it contains, falling back to its own best
    container outside the host's recurring boilerplate. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and comments are removed, HTML entities are decoded, whitespace within
    a block is collapsed, and blocks are joined with newlines.

    Null or empty HTML, or a page with no article, gives empty text and a null path. Pages without
    a host are scored in isolation. Pages are parsed in full, regardless of length or depth. Ties
    between paths are broken by total score. Duplicate rows each vote and get identical results,
    and empty input gives empty output.
    """
    host_col = unique_column_name(pages_df, "voting_host")
    consensus_col = unique_column_name(pages_df, "consensus")
    html = F.make_valid_utf8(html_col)
    host_pages_df = pages_df.select(
        extract_host(url_col).alias("host"), html.alias("html")
    ).dropna()
    consensus_df = _aggregate_host_votes(host_pages_df, min_votes, min_share).toDF(
        host_col, consensus_col
    )
    extract_udf = make_text_udf(_extract_articles, "text string, content_path string")
    return with_derived_columns(
        pages_df.join(consensus_df, extract_host(url_col) == F.col(host_col), "left"),
        extract_udf(
            html, F.col(consensus_col)["winners"], F.col(consensus_col)["boilerplate"]
        ),
        lambda article: {name: article[name] for name in _ARTICLE_TYPE.names},
    ).drop(host_col, consensus_col)


def _aggregate_host_votes(
    pages_df: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Aggregate page votes into per-host consensus and boilerplate paths.

    ``winners`` lists consensus paths, best first. ``boilerplate`` lists paths that are present but
    not selected on most pages. Both lists stay small regardless of a host's page count, since each
    entry requires a minimum fraction of its pages.
    """
    schema = "host string, path bigint, pages bigint, votes bigint, score bigint"
    path_stats_df = materialize_scratch_table(
        pages_df.mapInArrow(_cast_votes, schema)
        .groupBy("host", "path")
        .agg(*(F.sum(name).alias(name) for name in ("pages", "votes", "score")))
    )
    host_totals_df = materialize_scratch_table(
        path_stats_df.groupBy("host").agg(F.sum("votes").alias("turnout"))
    )
    is_consensus = F.col("votes") >= F.greatest(
        F.lit(min_votes), min_share * F.col("turnout")
    )
    is_often_rejected = F.col("pages") - F.col("votes") >= F.greatest(
        F.lit(min_votes), F.col("turnout") / 2
    )
    consensus_paths = F.collect_list(
        F.when(is_consensus, F.struct("votes", "score", "path"))
    )
    path_lists = F.struct(
        F.sort_array(consensus_paths, asc=False)["path"].alias("winners"),
        F.collect_list(F.when(~is_consensus, F.col("path"))).alias("boilerplate"),
    )
    relevant_paths_df = path_stats_df.join(host_totals_df, "host").where(
        is_consensus | is_often_rejected
    )
    return materialize_scratch_table(relevant_paths_df.groupBy("host").agg(path_lists))


def _cast_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        page_counts, votes, scores = Counter(), Counter(), Counter()
        for row_slice in split_batch(batch["html"]):
            for host, html in zip(
                batch["host"][row_slice].to_pylist(),
                batch["html"][row_slice].to_pylist(),
            ):
                page = ScoredPage(html)
                page_counts.update(
                    {(host, container.path) for container in +page.scores}
                )
                if best := page.best():
                    votes[host, best.path] += 1
                    scores[host, best.path] += int(page.scores[best])
        if page_counts:
            rows = [
                (*key, count, votes[key], scores[key])
                for key, count in page_counts.items()
            ]
            yield pa.record_batch(
                list(zip(*rows)), ["host", "path", "pages", "votes", "score"]
            )


def _extract_articles(
    htmls: pa.Array, winners: pa.Array, boilerplate: pa.Array
) -> pa.Array:
    rows = zip(htmls.to_pylist(), winners.to_pylist(), boilerplate.to_pylist())
    articles = [
        ScoredPage(html or "").article(consensus or (), excluded or ())
        for html, consensus, excluded in rows
    ]
    return pa.array(articles, _ARTICLE_TYPE)


class ScoredPage:
    """A parsed page with containers scored by non-link characters plus half their children's scores.

    Characters are weighted higher in containers that have a headline or are labelled as content.
    If the page declares a content element, only containers within it are candidates.
    """

    def __init__(self, html: str) -> None:
        outline = Outline(html)
        boilerplate = _find_boilerplate(outline)
        self._blocks = outline.blocks
        self._usable = [
            container
            for container in outline.containers
            if container not in boilerplate
        ]
        self._headed = {
            block.container for block in outline.blocks if block.is_headline
        }
        self.scores: Counter[Container] = Counter()
        for container, text, link_chars, *_ in outline.blocks:
            if container not in boilerplate:
                weight = _HEADLINE_WEIGHT if container in self._headed else 1
                weight *= _CONTENT_WEIGHT if container.label.is_content else 1
                self.scores[container] += weight * (len(text) - link_chars)
        for container in reversed(self._usable[1:]):
            self.scores[container.parent] += self.scores[container] / 2
        self._declared = self._declared_content()
        self._candidates = self._within({self._declared or outline.containers[0]})

    def best(self, boilerplate: Collection[int] = ()) -> Container | None:
        """Return the top-scoring container or its enclosing article. Ties resolve to the first."""
        eligible = (
            c
            for c in self._candidates
            if c.path not in boilerplate or c in self._headed
        )
        best = self._top(eligible) or self._declared
        article = best and best.article
        if (
            article
            and article not in self._headed
            and article.outer_article in self._headed
        ):
            return article.outer_article
        return article or (best.parent if best and self._is_inset(best) else best)

    def article(
        self, winners: Sequence[int], boilerplate: Sequence[int]
    ) -> tuple[str, str | None]:
        """Return the article text and its human-readable DOM path.

        Uses the first consensus path that has text, falling back to the page's best container.
        """
        page_best = self.best(set(boilerplate))
        consensus_matches = (
            self._top(c for c in self._candidates if c.path == path) for path in winners
        )
        root = next(filter(None, consensus_matches), page_best)
        if root is None:
            return "", None
        if page_best in self._headed and self._overrules(page_best, root):
            root = page_best
        included = set(self._within(self._parts(root)))
        blocks = [
            b
            for b in self._blocks
            if b.container in included or self._introduces(b, root)
        ]
        if not root.article:
            blocks = self._with_headline(_strip_menus(blocks), root)
        content_path = " > ".join(
            container.label.step for container in reversed(_get_ancestors(root))
        )
        return "\n".join(block.text for block in blocks), content_path

    def _top(self, containers: Iterable[Container]) -> Container | None:
        return max(
            filter(self.scores.get, containers), key=self.scores.get, default=None
        )

    def _within(self, roots: Collection[Container]) -> list[Container]:
        """Return ``roots`` and their descendants in document order, excluding boilerplate."""
        selected = {}
        for container in self._usable:
            if container in roots or container.parent in selected:
                selected[container] = None
        return list(selected)

    def _declared_content(self) -> Container | None:
        """Return the only ``article`` with a headline and other text, falling back to ``main``."""
        blocks = [block for block in self._blocks if self.scores[block.container]]
        headline_articles = {
            block.container.article for block in blocks if block.is_headline
        } - {None}
        articles = headline_articles & {
            block.container.article for block in blocks if not block.is_headline
        }
        if len(articles) == 1:
            return articles.pop()
        return self._top(
            container for container in self._usable if container.tag == "main"
        )

    def _is_inset(self, container: Container) -> bool:
        """Return whether a container is embedded in article text, like a table cell or quotation."""
        parent = container.parent
        if parent is None or container in self._headed or container.label.is_content:
            return False
        block_containers = [
            b.container for b in self._blocks if b.container in (container, parent)
        ]
        is_article = parent.label.is_content or self._shares_headline(container)
        return (
            is_article
            and container in block_containers
            and block_containers[0] is block_containers[-1] is parent
        )

    def _with_headline(self, blocks: list[Block], root: Container) -> list[Block]:
        """Prepend the immediately preceding headline to untitled blocks if they share a wrapper."""
        if not blocks or blocks[0].is_heading or blocks[0] is self._blocks[0]:
            return blocks
        *_, previous = takewhile(lambda block: block is not blocks[0], self._blocks)
        common_ancestors = set(_get_ancestors(root)[:-1]).intersection(
            _get_ancestors(previous.container)
        )
        is_article_headline = (
            previous.is_headline
            and common_ancestors
            and self.scores[previous.container]
        )
        return [previous, *blocks] if is_article_headline else blocks

    def _overrules(self, page_best: Container, consensus: Container) -> bool:
        """Return whether the consensus container is only a wrapper or scores too low on this page."""
        if consensus in _get_ancestors(page_best):
            has_direct_text = any(
                block.container is consensus for block in self._blocks
            )
            return not (has_direct_text or consensus.label.is_content)
        return self.scores[page_best] > _OVERRIDE_FACTOR * self.scores[consensus]

    def _parts(self, root: Container) -> set[Container]:
        """Return ``root``, its continuations and any lead-in siblings under the same headline."""
        *parts, last = (
            container for container in self._usable if self._continues(container, root)
        )
        if self._shares_headline(root):
            for sibling in self._usable[: self._usable.index(last)]:
                is_similar = (
                    sibling.label == root.label or sibling.tag == root.tag == "section"
                )
                if sibling.parent is root.parent and (
                    is_similar or sibling.label.is_lead
                ):
                    parts.append(sibling)
        return {*parts, last}

    def _shares_headline(self, root: Container) -> bool:
        """Return whether the headline is in the container's parent wrapper instead of inside it."""
        wrapper = root.parent
        return (
            wrapper in self._headed
            and wrapper.tag != "body"
            and root not in self._headed
        )

    def _continues(self, container: Container, root: Container) -> bool:
        """Return whether a container is ``root`` or another part of the same article."""
        if root.tag == "article" and root in self._headed:
            return container is root
        if container.tag == root.tag == "section" and container.parent is root.parent:
            if (
                self._shares_headline(root)
                and container.label.classes == root.label.classes
            ):
                return True
        if container.path != root.path or container.label != root.label:
            return False
        is_named = root.tag == "section" or bool(root.label.classes)
        return (
            is_named
            or self.scores[container] >= _CONTINUATION_SHARE * self.scores[root]
        )

    def _introduces(self, block: Block, root: Container) -> bool:
        """Return whether a block is the article header's headline or is in the headline's wrapper."""
        container = block.container
        if container is root.parent:
            return self._shares_headline(root)
        is_child_or_sibling = container.parent is not None and container.parent in (
            root,
            root.parent,
        )
        return (
            block.is_headline
            and is_child_or_sibling
            and container.parent.label.is_content
        )


def _strip_menus(blocks: list[Block]) -> list[Block]:
    """Remove unlabelled menus: leading and trailing runs of link-only blocks."""

    def count_menu_blocks(ordered_blocks: Iterable[Block]) -> int:
        link_counts = list(
            takewhile(bool, (block.bare_links for block in ordered_blocks))
        )
        return len(link_counts) if sum(link_counts) >= _MIN_MENU_ENTRIES else 0

    return blocks[
        count_menu_blocks(blocks) : len(blocks) - count_menu_blocks(reversed(blocks))
    ]


def _find_boilerplate(outline: Outline) -> set[Container]:
    """Return the boilerplate containers and their descendants.

    A boilerplate-like name is ignored on a wrapper that contains the headline and most of the
    page's text, and on containers returned by :func:`_find_fallback_containers`.
    """
    char_counts = Counter()
    link_char_counts = Counter()
    block_counts = Counter()
    main_containers = {
        container for container in outline.containers if container.tag == "main"
    }
    for container, text, link_chars, is_headline, *_ in outline.blocks:
        char_counts[container] += len(text)
        link_char_counts[container] += link_chars
        block_counts[container] += 1
        if is_headline:
            main_containers.add(container)
    body, *descendants = outline.containers
    for container in reversed(descendants):
        for counter in (char_counts, link_char_counts, block_counts):
            counter[container.parent] += counter[container]
        if container in main_containers:
            main_containers.add(container.parent)

    boilerplate = _find_comments(outline, block_counts)
    fallbacks = _find_fallback_containers(outline, char_counts)
    for container in descendants:
        label = container.label
        size = char_counts[container]
        is_wrapper = (
            container in fallbacks
            or container in main_containers
            and 2 * size > char_counts[body]
        )
        is_menu = (
            block_counts[container] >= _MIN_MENU_ENTRIES
            and link_char_counts[container] > _MENU_LINK_DENSITY * size
        )
        is_likely_boilerplate = (
            label.is_suspect
            and not is_wrapper
            or is_menu
            and container not in main_containers
        )
        if (
            label.is_furniture
            or is_likely_boilerplate
            or container.parent in boilerplate
        ):
            boilerplate.add(container)
    return boilerplate


def _find_comments(
    outline: Outline, block_counts: Counter[Container]
) -> set[Container]:
    """Find comment sections: ``article`` elements nested after an outer article's headline and text.

    They must be in a wrapper with at most one other block, such as a heading. The wrapper is
    returned so that the heading is removed too.
    """
    headline_articles = set()
    started_articles = set()
    nested_counts = Counter()
    for block in outline.blocks:
        if article := block.container.article:
            if (
                article.outer_article in started_articles
                and article.parent is not article.outer_article
            ):
                nested_counts[article.parent] += 1
            elif block.is_headline:
                headline_articles.add(article)
            elif article in headline_articles and not block.container.heads:
                started_articles.add(article)
    wrappers = (wrapper for wrapper in nested_counts if not wrapper.label.is_content)
    return {
        wrapper
        for wrapper in wrappers
        if block_counts[wrapper] <= nested_counts[wrapper] + 1
    }


def _find_fallback_containers(
    outline: Outline, char_counts: Counter[Container]
) -> set[Container]:
    """Find containers to keep when no headline or article lies outside suspected boilerplate.

    Returns the first ``article`` element with a headline, along with its ancestors. Otherwise,
    returns forms and content-labelled containers that hold boilerplate and whose remaining text
    makes up most of the page.
    """
    body, *descendants = outline.containers
    flagged, flagged_chars = set(), Counter()
    for container in descendants:
        if container.label.stands_apart or container.parent in flagged:
            flagged.add(container)
    headline_containers = [
        block.container for block in outline.blocks if block.is_headline
    ]
    if not flagged.issuperset(
        [*headline_containers, *(c for c in descendants if c.tag == "article")]
    ):
        return set()
    if article := next(
        (container.article for container in headline_containers if container.article),
        None,
    ):
        return set(_get_ancestors(article))
    for container in reversed(descendants):
        counter = char_counts if container.label.stands_apart else flagged_chars
        flagged_chars[container.parent] += counter[container]
    candidates = (
        c
        for c in descendants
        if flagged_chars[c] and (c.tag == "form" or c.label.is_content)
    )
    return {
        c
        for c in candidates
        if 2 * (char_counts[c] - flagged_chars[c]) > char_counts[body]
    }


def _get_ancestors(container: Container) -> list[Container]:
    ancestors = [container]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    return ancestors
