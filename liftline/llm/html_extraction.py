"""Extract the main text of web pages using a wrapper inferred from all pages of each host.

Each task aligns its pages into one partial wrapper per host. Partial wrappers are merged by salted key
and then by host, which handles skewed hosts and avoids shuffling pages during inference. Extraction
aligns each page with its host's wrapper and reads the slots that contain the article.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from liftline import storage
from liftline.llm import wrappers
from liftline.llm.corpus import alias_passthrough_columns, restore_passthrough_columns
from liftline.llm.main_content import find_main_blocks
from liftline.llm.words import slice_by_bytes

# Per-task limits that trigger a flush of partial wrappers or a cache eviction. Wrappers are never truncated.
_HOSTS_IN_MEMORY = 256
_TEXTS_IN_MEMORY = 100_000
_PACKED_BYTES_IN_MEMORY = 2 << 20
_NUM_SALTS = 256
_MAX_BROADCAST_BYTES = 32 << 20
_WRAPPERS_SCHEMA = "host string, wrapper binary"


def infer_wrappers(pages_df: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from the ``url`` and ``html`` columns. Inspect it with ``format_wrapper``."""
    wrappers_df = pages_df.select(_extract_host().alias("host"), "html").mapInArrow(
        _align_pages, _WRAPPERS_SCHEMA
    )
    for partition_keys in (
        ["host", pmod(xxhash64("wrapper"), lit(_NUM_SALTS))],
        ["host"],
    ):
        wrappers_df = (
            wrappers_df.repartition(*partition_keys)
            .sortWithinPartitions("host", "wrapper")
            .mapInArrow(_merge, _WRAPPERS_SCHEMA)
        )
    return wrappers_df


def extract_main_text(
    pages_df: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Add each page's article as ``text``, with blocks separated by blank lines, and its length as ``n_chars``.

    Wrappers are inferred from ``pages_df`` unless ``wrappers_df`` is provided. If a host has no wrapper,
    extraction falls back to the page's own structure. Pages with a null or unparseable ``url`` are treated
    as one host. Null or empty ``html`` produces empty text. All rows are returned, including duplicates.
    Existing ``text`` and ``n_chars`` columns are overwritten and other columns pass through. Pages are never
    truncated, and ties between containers resolve to the first. Empty input returns an empty DataFrame.
    """

    @arrow_udf("string")
    def extract_article_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        deserialize = _make_cached_deserializer()
        for html, serialized_wrappers in batches:
            for row_slice in slice_by_bytes(html):
                pairs = zip(
                    html[row_slice].to_pylist(),
                    serialized_wrappers[row_slice].to_pylist(),
                )
                yield pa.array(
                    [
                        extract_article(page, wrapper and deserialize(wrapper))
                        for page, wrapper in pairs
                    ],
                    pa.string(),
                )

    if wrappers_df is None:
        wrappers_df = storage.kept(infer_wrappers(pages_df), "wrappers")
    estimated_bytes = (
        wrappers_df.agg(
            F.sum(octet_length("host") + octet_length("wrapper") + 64)
        ).first()[0]
        or 0
    )
    lookup_df = wrappers_df.hint(
        "broadcast" if estimated_bytes <= _MAX_BROADCAST_BYTES else "merge"
    )
    joined_df = pages_df.select(
        _extract_host().alias("host"), "html", *alias_passthrough_columns(pages_df)
    ).join(lookup_df, "host", "left")
    text = extract_article_udf("html", "wrapper")
    return joined_df.select(
        restore_passthrough_columns(
            pages_df, {"text": text, "n_chars": length(text).cast("long")}
        )
    )


def extract_article(html: str | None, wrapper: wrappers.Node | None) -> str:
    """Extract the article text from a single page, using ``wrapper`` if provided."""
    page, texts = wrappers.parse(html or "", numbered=True)
    return "\n\n".join(
        texts[block_idx]
        for block_idx in find_main_blocks(
            wrappers.generalise(wrapper, page) if wrapper else page
        )
    )


def format_wrapper(wrapper: bytes) -> str:
    """A stored wrapper as text, such as ``<ul>(<li>#text</li>)+</ul>``."""
    return str(_deserialize_wrapper(wrapper))


def _extract_host() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
    return lower(regexp_extract(coalesce("url", lit("")), host_pattern, 1))


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers_by_host: dict[str, wrappers.Node] = {}
    num_texts = 0
    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page, texts = wrappers.parse(html.as_py() or "")
            if texts:
                wrappers_by_host[host] = (
                    wrappers.generalise(wrappers_by_host[host], page)
                    if host in wrappers_by_host
                    else page
                )
                num_texts += len(texts)
            if (
                len(wrappers_by_host) == _HOSTS_IN_MEMORY
                or num_texts >= _TEXTS_IN_MEMORY
            ):
                yield from _serialize_wrappers(wrappers_by_host.items())
                wrappers_by_host, num_texts = {}, 0
    yield from _serialize_wrappers(wrappers_by_host.items())


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_host_wrappers(rows: Iterable[dict]) -> wrappers.Node:
        return reduce(
            wrappers.generalise, (_deserialize_wrapper(row["wrapper"]) for row in rows)
        )

    rows_by_host = groupby(
        (row for batch in batches for row in batch.to_pylist()), lambda row: row["host"]
    )
    return _serialize_wrappers(
        (host, merge_host_wrappers(host_rows)) for host, host_rows in rows_by_host
    )


def _serialize_wrappers(
    host_wrappers: Iterable[tuple[str, wrappers.Node]],
) -> Iterator[pa.RecordBatch]:
    for batch in batched(host_wrappers, _HOSTS_IN_MEMORY):
        serialized_wrappers = [
            zlib.compress(json.dumps(wrapper).encode()) for _, wrapper in batch
        ]
        yield pa.record_batch(
            {"host": [host for host, _ in batch], "wrapper": serialized_wrappers}
        )


def _make_cached_deserializer() -> Callable[[bytes], wrappers.Node]:
    """Wrap ``_deserialize_wrapper`` in an LRU cache that evicts by entry count and serialized size."""
    cache: dict[bytes, wrappers.Node] = {}

    def deserialize(wrapper: bytes) -> wrappers.Node:
        if wrapper not in cache:
            while (
                len(cache) >= _HOSTS_IN_MEMORY
                or sum(map(len, cache)) > _PACKED_BYTES_IN_MEMORY
            ):
                del cache[next(iter(cache))]
        cache[wrapper] = cache.pop(wrapper, None) or _deserialize_wrapper(wrapper)
        return cache[wrapper]

    return deserialize


def _deserialize_wrapper(wrapper: bytes) -> wrappers.Node:
    return wrappers.restored(json.loads(zlib.decompress(wrapper)))
