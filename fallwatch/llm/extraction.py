"""Extract the main text of web pages, using a suffix array over each host's pages to detect boilerplate.

Pages are parsed into blocks before they are grouped, which drops the markup and any elements it marks as non-content.
The token streams of a host's pages are then concatenated. Blocks covered by long substrings that occur in many
distinct pages are boilerplate, and the remaining blocks are the text.

A large host is split into groups of bounded size so that it need not fit into one task, but repeats are still counted
over all its pages. A shingle that reaches a frequency ratio on the host must also reach it in at least one group, so
each group's suffix array generates candidates, every group counts them, and the threshold is applied to the summed
counts. Results do not depend on the grouping.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from fallwatch.llm.arrays import (
    coverage_mask,
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from fallwatch.llm.markup import (
    Block,
    Region,
    select_blocks,
    parse_text_blocks,
    text_length,
)
from fallwatch.llm.suffix_array import shingle_page_frequencies
from fallwatch.llm.tables import read_table, materialize
from fallwatch.llm.words import Words, distinct, string_hashes
from fallwatch.llm.workers import Columns, with_computed_columns
from fallwatch.operators.skew import explode_salts, salted_join

_BLOCKS_SCHEMA = "blocks array<struct<text string, tag string, region tinyint, is_links boolean, shared_depth int>>"
_COUNTS_SCHEMA = "host string, stretch long, pages long"
_GROUP_BYTES = 16 << 20
# A region is treated as the main content if it has the headline or this fraction of the page's non-boilerplate text.
_REGION_SHARE = 1 / 3


@dataclass(frozen=True)
class BoilerplateRule:
    """Detection thresholds: a block is boilerplate if repeats of ``min_tokens`` or more cover ``coverage`` of it.

    A repeat must occur in at least ``share`` of the distinct pages, and in at least two. Inside a marked article, or
    on a page that would lose nearly all its text, a repeat is more likely a quotation or a reprint. There it must
    occur in ``article_share`` of the pages, and in at least ``article_pages``.
    """

    min_tokens: int = 8
    coverage: float = 0.6
    share: float = 0.2
    article_share: float = 0.75
    article_pages: int = 5
    reprint_coverage: float = 0.9


class _TokenStream:
    """The concatenated tokens of distinct, non-empty pages. A shingle (``stretch``) is ``length`` consecutive tokens.

    Each block is a tag token followed by its words, which span ``starts`` to ``stops``. Short blocks are padded with
    the tag token, so that a block repeated in full still matches a shingle. Each page ends with a unique sentinel.
    """

    def __init__(self, pages: list[tuple[Block, ...]], shingle_size: int) -> None:
        blocks = [block for page in pages for block in page]
        self.pages, self.length = pages, shingle_size
        self._words = Words([block.text.encode() for block in blocks])
        self._tags, self._tag_codes = distinct(
            pa.array([block.tag for block in blocks])
        )
        page_of_block = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
        self._lengths = np.maximum(self._words.counts + 1, shingle_size)
        self.starts = lengths_to_offsets(self._lengths)[:-1] + page_of_block + 1
        self.stops = self.starts + self._words.counts
        page_lengths = np.bincount(page_of_block, self._lengths).astype(np.int64) + 1
        self.page_of_token = np.repeat(np.arange(len(pages)), page_lengths)

    def _tokens(self, words: np.ndarray, tags: np.ndarray) -> np.ndarray:
        tokens = (
            len(words)
            + len(tags)
            + np.arange(len(self.page_of_token), dtype=tags.dtype)
        )
        tokens[concat_ranges(self.starts - 1, self._lengths)] = np.repeat(
            tags[self._tag_codes], self._lengths
        )
        tokens[concat_ranges(self.starts, self._words.counts)] = words
        return tokens

    def sharing(self) -> np.ndarray:
        """Return, for each position, the number of pages that contain the shingle starting there."""
        vocabulary, codes = distinct(self._words.strings())
        tokens = self._tokens(codes, len(vocabulary) + np.arange(len(self._tags)))
        return shingle_page_frequencies(tokens, self.page_of_token, self.length)

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each shingle within a page, and a 64-bit hash that is stable across page groups."""
        tokens = self._tokens(
            self._words.hashes(), hash_rows(string_hashes(self._tags.cast(pa.binary())))
        )
        starts = np.flatnonzero(
            self.page_of_token[: -self.length] == self.page_of_token[self.length :]
        )
        return starts, rolling_hashes(tokens, self.length)[starts].view(np.int64)

    def find(self, target_hashes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each matching shingle and its index in ``target_hashes``."""
        starts, hashes = self.stretches()
        indices = (
            pc.index_in(hashes, target_hashes.combine_chunks())
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        return starts[indices >= 0], indices[indices >= 0]


def _host_shingle_frequencies(
    stream: _TokenStream, repeats: pa.Table | None
) -> tuple[np.ndarray, int]:
    """Return each shingle's host-wide page frequency and the host's page count.

    If ``repeats`` is None, the stream contains all of the host's pages.
    """
    if repeats is None:
        return stream.sharing(), len(stream.pages)
    page_freqs = np.zeros(len(stream.page_of_token), np.int64)
    starts, indices = stream.find(repeats["stretch"])
    page_freqs[starts] = repeats["pages"].to_numpy()[indices]
    return page_freqs, repeats["host_pages"].to_numpy().max(initial=0)


def _remove_boilerplate(
    pages: list[tuple[Block, ...]], repeats: pa.Table | None, rule: BoilerplateRule
) -> list[list[Block]]:
    """Return the non-boilerplate blocks of each page. Pages must be distinct and non-empty."""
    stream = _TokenStream(pages, rule.min_tokens)
    page_of_token = stream.page_of_token
    starts = stream.starts
    stops = stream.stops
    page_freqs, host_page_count = _host_shingle_frequencies(stream, repeats)

    def flag_repeated(min_pages: int, min_share: float) -> np.ndarray:
        repeat_starts = np.flatnonzero(
            page_freqs >= max(min_pages, math.ceil(min_share * host_page_count))
        )
        cum_covered = lengths_to_offsets(
            coverage_mask(
                repeat_starts, repeat_starts + rule.min_tokens, len(page_freqs)
            )
        )
        return cum_covered[stops] - cum_covered[starts] >= rule.coverage * (
            stops - starts
        )

    is_common = flag_repeated(2, rule.share)
    is_sitewide = flag_repeated(rule.article_pages, rule.article_share)
    page_idx = page_of_token[starts]
    n_words = (stops - starts) * ~is_sitewide
    is_reprint = np.bincount(
        page_idx, n_words * is_common
    ) >= rule.reprint_coverage * np.bincount(page_idx, n_words)
    in_article = np.array(
        [block.region == Region.ARTICLE for blocks in pages for block in blocks]
    )
    keep_flags = iter(
        (~np.where(in_article | is_reprint[page_idx], is_sitewide, is_common)).tolist()
    )
    return [select_blocks(blocks, keep_flags) for blocks in pages]


def _find_content_region(
    blocks: list[Block], headline: Block | None
) -> tuple[int, list[bool]]:
    """Return the most specific region that contains the page's content, and a mask of its blocks."""
    for region in (Region.ARTICLE, Region.MAIN):
        region_blocks = [block for block in blocks if block.region >= region]
        has_headline = any(block.tag == "h1" for block in region_blocks)
        if (
            has_headline
            or region_blocks
            and text_length(region_blocks) >= _REGION_SHARE * text_length(blocks)
        ):
            return region, [
                block.region >= region or block is headline and not has_headline
                for block in blocks
            ]
    return Region.UNMARKED, [True] * len(blocks)


def _blocks_around_headline(blocks: list[Block]) -> list[Block]:
    """Return the blocks of the smallest element that contains the headline and at least half of the other text."""
    headline_idx = next(
        (i for i, block in enumerate(blocks) if block.tag == "h1"), None
    )
    if headline_idx is None or len(blocks) == 1:
        return blocks
    depths = [block.shared_depth for block in blocks]
    before, after = (
        [*accumulate(side, min)]
        for side in (depths[headline_idx:0:-1], depths[headline_idx + 1 :])
    )
    ancestor_depths = np.array([*reversed(before), math.inf, *after])
    order = np.argsort(-ancestor_depths)[1:]
    cum_len = np.cumsum([len(blocks[i].text) for i in order])
    return select_blocks(
        blocks,
        ancestor_depths
        >= ancestor_depths[order[np.searchsorted(cum_len, cum_len[-1] / 2)]],
    )


def _extract_main_text(blocks: list[Block]) -> str:
    """Extract the marked article from non-boilerplate blocks, falling back to the prose around the headline."""
    headline = next((block for block in blocks if block.tag == "h1"), None)
    region, region_mask = _find_content_region(blocks, headline)
    if region == Region.ARTICLE:
        blocks = select_blocks(blocks, region_mask)
    else:
        is_prose = (
            inside and (block is headline or not block.is_links)
            for block, inside in zip(blocks, region_mask)
        )
        blocks = _blocks_around_headline(select_blocks(blocks, is_prose))
    return "\n".join(block.text for block in blocks)


def _parse_pages(htmls: list[bytes]) -> Columns:
    return {
        "blocks": [parse_text_blocks(html.decode(errors="replace")) for html in htmls]
    }


def _unpack_pages(
    group: pa.Table,
) -> tuple[list[tuple[Block, ...]], list[tuple[Block, ...]]]:
    """Return the blocks of each row, and the distinct, non-empty pages among them."""
    block_lists = group["blocks"].combine_chunks()
    blocks = list(
        map(Block, *(field.to_pylist() for field in block_lists.flatten().flatten()))
    )
    offsets = lengths_to_offsets(block_lists.value_lengths().to_numpy()).tolist()
    pages = [tuple(blocks[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    return pages, [page for page in dict.fromkeys(pages) if page]


def _extract_group(
    group: pa.Table, repeats: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    pages, distinct_pages = _unpack_pages(group)
    is_whole_host = group["groups"].null_count > 0
    cleaned = (
        _remove_boilerplate(distinct_pages, None if is_whole_host else repeats, rule)
        if distinct_pages
        else []
    )
    text_by_page = dict(zip(distinct_pages, map(_extract_main_text, cleaned)))
    text_column = pa.array([text_by_page.get(page, "") for page in pages], pa.string())
    return group.select(["page_id", "url"]).append_column("text", text_column)


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each partition's pages by digest.

    Duplicates must be shuffled to the same group to count once, so dropping them early keeps that group from skewing.
    """
    seen = set()
    for batch in batches:
        new_rows = {
            digest: i
            for i, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(new_rows)
        yield batch.take(np.fromiter(new_rows.values(), np.int64))


def _build_host_table(
    group: pa.Table, **columns: np.ndarray | pa.ChunkedArray
) -> pa.Table:
    return pa.table(
        {
            "host": group["host"].take(np.zeros(len(columns["pages"]), np.int64)),
            **columns,
        }
    )


def _count_pages(group: pa.Table) -> pa.Table:
    return _build_host_table(group, pages=np.array([len(group["digest"].unique())]))


def _find_candidate_shingles(
    group: pa.Table, shingle_size: int, min_share: float
) -> pa.Table:
    """Return the shingles found in more than ``min_share`` of a group's distinct pages, with their page counts."""
    stream = _TokenStream(_unpack_pages(group)[1], shingle_size)
    starts, hashes = stream.stretches()
    page_freqs = stream.sharing()[starts]
    is_frequent = page_freqs > min_share * len(stream.pages)
    shingles, first_indices = np.unique(hashes[is_frequent], return_index=True)
    return _build_host_table(
        group, stretch=shingles, pages=page_freqs[is_frequent][first_indices]
    )


def _count_candidate_shingles(
    group: pa.Table, candidates: pa.Table, shingle_size: int
) -> pa.Table:
    """Return the candidate shingles found in a group, with the number of distinct pages that contain each."""
    indices = counts = np.empty(0, np.int64)
    if len(group) and len(candidates):
        stream = _TokenStream(_unpack_pages(group)[1], shingle_size)
        starts, match_indices = stream.find(candidates["stretch"])
        page_shingle_pairs = np.unique(
            stream.page_of_token[starts] * len(candidates) + match_indices
        )
        indices, counts = np.unique(
            page_shingle_pairs % len(candidates), return_counts=True
        )
    return _build_host_table(
        group, stretch=candidates["stretch"].take(indices), pages=counts
    )


def _find_host_repeats(
    pages_with_host: DataFrame, large_hosts: DataFrame, rule: BoilerplateRule
) -> DataFrame:
    """Return (host, stretch, pages, host_pages, groups) for each shingle that counts as a repeat on a large host.

    A group omits a shingle only if its frequency is at most half the rule's share. The reported counts must therefore
    cover the other half, which bounds a host's candidates by page length, regardless of the number of pages.
    """
    pages = salted_join(
        pages_with_host, large_hosts, ["host"], ["page_id", "url"], may_broadcast=True
    )
    pages = with_computed_columns(pages, _parse_pages, _BLOCKS_SCHEMA, "html").filter(
        F.size("blocks") > 0
    )
    digest = F.xxhash64("host", "blocks")
    pages = pages.select(
        "host",
        "blocks",
        digest.alias("digest"),
        F.pmod(digest, "groups").alias("group"),
    )
    # All three passes consume the same full groups, so that Spark reuses a single shuffle.
    grouped = pages.mapInArrow(_deduplicate_within_partition, pages.schema).groupBy(
        "host", "group"
    )
    host_sizes = grouped.applyInArrow(_count_pages, "host string, pages long").groupBy(
        "host"
    )
    host_sizes = host_sizes.agg(F.sum("pages").alias("host_pages")).join(
        large_hosts, "host"
    )
    shingle_size = rule.min_tokens
    min_share = min(rule.share, rule.article_share)

    def filter_frequent(counts: DataFrame, unreported_share: float) -> DataFrame:
        totals = counts.groupBy("host", "stretch").agg(F.sum("pages").alias("pages"))
        upper_bound = F.col("pages") + unreported_share * F.col("host_pages")
        threshold = F.greatest(F.lit(2), min_share * F.col("host_pages"))
        return salted_join(totals, host_sizes, ["host"], ["stretch"]).filter(
            upper_bound >= threshold
        )

    candidates = filter_frequent(
        grouped.applyInArrow(
            lambda group: _find_candidate_shingles(group, shingle_size, min_share / 2),
            _COUNTS_SCHEMA,
        ),
        min_share / 2,
    )
    cogrouped = grouped.cogroup(_replicate_to_groups(candidates))
    return filter_frequent(
        cogrouped.applyInArrow(
            lambda group, shingles: _count_candidate_shingles(
                group, shingles, shingle_size
            ),
            _COUNTS_SCHEMA,
        ),
        0,
    )


def _replicate_to_groups(repeats: DataFrame) -> GroupedData:
    replicated = repeats.withColumn(
        "group", explode_salts(F.col("groups"))
    ).withColumnRenamed("host", "owner")
    return replicated.groupBy("owner", "group")


def _url_host() -> Column:
    authority = F.regexp_extract(
        F.trim(F.coalesce("url", F.lit(""))),
        r"^(?:[^:/?#]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)",
        1,
    )
    return F.lower(authority)


def extract_text(
    pages: DataFrame, rule: BoilerplateRule = BoilerplateRule(), group_pages: int = 256
) -> DataFrame:
    """Extract (page_id, url, text, n_chars) from each row's full ``html``, with one block per line in page order.

    Null, empty and boilerplate-only pages yield empty text. Pages without a host in their ``url`` are treated as a
    single host. Duplicate rows are preserved, and pages with identical blocks count once, so duplicates are not
    mistaken for boilerplate. IDs may be null, and other columns are ignored. A group holds up to about ``group_pages``
    pages, or fewer if that would exceed 16 MiB of HTML. This bounds memory use and does not affect the output.
    """
    pages_with_host = pages.select("page_id", "url", "html", _url_host().alias("host"))
    num_groups = F.ceil(
        F.greatest(
            F.count("*") / group_pages, F.sum(F.octet_length("html")) / _GROUP_BYTES
        )
    )
    large_hosts = materialize(
        pages_with_host.groupBy("host")
        .agg(num_groups.alias("groups"))
        .filter("groups > 1"),
        "large-hosts",
    )
    repeats = materialize(
        _find_host_repeats(pages_with_host, large_hosts, rule), "host-repeats"
    )
    parsed = with_computed_columns(
        pages_with_host, _parse_pages, _BLOCKS_SCHEMA, "html"
    ).drop("html")
    parsed = parsed.withColumn("draw", F.xxhash64("page_id", "url", "blocks"))
    parsed = salted_join(
        parsed, large_hosts, ["host"], ["draw"], "left", may_broadcast=True
    )
    parsed = parsed.withColumn("group", F.pmod("draw", F.coalesce("groups", F.lit(1))))
    cogrouped = parsed.groupBy("host", "group").cogroup(_replicate_to_groups(repeats))
    schema = pages.select("page_id", "url", F.lit("").alias("text")).schema
    texts = cogrouped.applyInArrow(
        lambda group, host_repeats: _extract_group(group, host_repeats, rule), schema
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
