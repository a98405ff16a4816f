"""The main text of web pages, by deducing each host's template (Arasu and Garcia-Molina, 2003).

Tokens that occur equally often in every page of a host form an equivalence class: one part of the template put them
there. Large, frequent classes that are ordered and nested alike in those pages make up the template, and what lies
between their tokens are the slots. The article is the slot that holds most of the host's changing text.

Each of the three passes works page by page and aggregates by host and token, so no host's pages meet in one task.
A page looks up only its own tokens, so its cost does not depend on the size of its host's template.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    least,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopewise.llm import frames
from slopewise.llm.arrays import counts_to_offsets, iter_slices, to_python_strings
from slopewise.llm.frames import as_text, build_lookup_table, normalize_id
from slopewise.llm.markup import PAGE_START, Page, parse_page
from slopewise.llm.slots import TemplateEntry, Slots, Template, get_class_layouts
from slopewise.llm.urls import extract_host
from slopewise.sources.workspace import materialize

# A class around changing text is a layout, and two pages are enough to show it. One whose text never changes could
# be part of a copied article, so it must occur in this share of the pages of its host or of the layout around it.
MIN_SUPPORT = 0.2
# A class is valid if it is laid out alike in this share of the pages that have it.
MIN_AGREEMENT = 0.8

_TOKEN_FIELDS = ("token", "token_class", "support", "weight")
# What an entry of a template takes in a Python worker.
_ENTRY_BYTES = 256

# Makes rows of a page and of the part of its host's template that concerns it.
_PageProcessor = Callable[[Page, Template], Iterable[tuple]]


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    templates: DataFrame | None = None,
) -> DataFrame:
    """One row `(page_id, url, text)` per input row. `templates` are deduced from the pages unless they are given.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms and comments.
    Character references are decoded, white space within a block becomes one space, and each block is a line.

    Pages of any length are read whole. Null html and pages without an article give an empty text. Pages without a
    host count as one site, and a page whose host has no template is judged by its own slots. Slots that tie are kept
    together, since neither outweighs the other. Repeated rows and null ids come back as they are, other columns are
    ignored, and an empty table gives an empty result.
    """
    if templates is None:
        templates = infer_templates(pages, url_column, html_column)
    rows = pages.select(
        normalize_id(pages, id_column).alias("page_id"),
        *_site_columns(url_column, html_column),
    )
    return _map_pages_with_templates(
        templates, rows, ["page_id", "url"], _extract_article, "text string"
    )


def infer_templates(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """One row per token of each host's template.

    Beside `host` and `token` it has the `token_class`, the outer token that the class is `nested_after`, the number
    of pages that `support` it, and for a start tag the mean `weight` of the slots inside.
    """
    rows = pages.select(*_site_columns(url_column, html_column))
    observed = "token long, token_class long, support long, order long, nested_after long, weight double"
    return (
        _map_pages_with_templates(
            _find_frequent_classes(rows), rows, ["host"], _emit_class_layouts, observed
        )
        .groupBy("host", "token", "token_class", "support", "order", "nested_after")
        .agg(count("*").alias("agreeing"), avg("weight").alias("weight"))
        .where(col("agreeing") >= MIN_AGREEMENT * col("support"))
        .select("host", *_TOKEN_FIELDS, "nested_after")
    )


def _site_columns(url_column: str, html_column: str) -> list[Column]:
    url = as_text(url_column)
    return [
        url.alias("url"),
        extract_host(url).alias("host"),
        as_text(html_column).alias("html"),
    ]


def _find_frequent_classes(rows: DataFrame) -> DataFrame:
    """The tokens of the frequent classes that have more than one token, a tag among them.

    A token's occurrence vector is never gathered. The sum of a hash of each page and count stands for it.
    """
    vectors = (
        _extract_tokens(rows)
        .groupBy("host", "token")
        .agg(
            count("*").alias("support"),
            xxhash64(F.sum("n"), F.sum(F.hash("page", "n"))).alias("token_class"),
            F.max("parent").alias("parent"),
            (F.min("content") != F.max("content")).alias("changing"),
        )
    )
    repeated = materialize(vectors.where("support > 1"))
    sizes = repeated.where(col("token") == PAGE_START).select(
        "host", col("support").alias("pages")
    )
    layouts = repeated.where("changing").selectExpr(
        "host", "token AS parent", "support AS layout_pages"
    )
    tags = (
        repeated.where("token >= 0")
        .join(sizes, "host")
        .join(layouts, ["host", "parent"], "left")
    )
    frequent = tags.where(
        col("changing")
        | (col("support") >= MIN_SUPPORT * least("pages", "layout_pages"))
    )
    keys = ["host", "token_class", "support"]
    classes = repeated.join(
        materialize(frequent.select(keys)), keys, "left_semi"
    ).groupBy(keys)
    large = classes.agg(collect_list("token").alias("tokens")).where("size(tokens) > 1")
    return large.selectExpr(
        "host", "explode(tokens) AS token", "token_class", "support", "0D AS weight"
    )


def _page_digest() -> Column:
    return xxhash64("url", "html")


def _extract_tokens(rows: DataFrame) -> DataFrame:
    counted = "token long, n long, parent long, content long"
    return _map_pages(
        rows.withColumn("page", _page_digest()),
        ["host", "page"],
        _count_tokens,
        counted,
        {},
    )


def _map_pages_with_templates(
    templates: DataFrame,
    rows: DataFrame,
    carried: list[str],
    work: _PageProcessor,
    made: str,
) -> DataFrame:
    """`_per_page` with the hosts' templates: sent to every task if they are small, and else joined token by token."""
    entries = materialize(templates.select("host", *_TOKEN_FIELDS))
    if (
        entries.agg(F.sum(octet_length("host") + _ENTRY_BYTES)).first()[0] or 0
    ) <= frames.BROADCAST_BYTES:
        by_host = defaultdict(dict)
        for host, token, *entry in entries.collect():
            by_host[host][token] = TemplateEntry(*entry)
        return _map_pages(rows, carried, work, made, by_host)
    matched = (
        _extract_tokens(rows)
        .select("host", "page", "token")
        .join(entries.hint("merge"), ["host", "token"])
    )
    own = build_lookup_table(
        matched, ["host", "page"], collect_set(struct(*_TOKEN_FIELDS)).alias("template")
    )
    return _map_pages(
        rows.withColumn("page", _page_digest()).join(own, ["host", "page"], "left"),
        carried,
        work,
        made,
    )


def _map_pages(
    rows: DataFrame,
    carried: list[str],
    work: _PageProcessor,
    made: str,
    by_host: Mapping[str, Template] | None = None,
) -> DataFrame:
    """The rows that `work` makes of each page, after its `carried` columns. Without `by_host`, it has a `template`."""
    columns = StructType([*rows.select(*carried).schema, *StructType.fromDDL(made)])
    schema = to_arrow_schema(columns)

    def work_through(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in iter_slices(batch)):
            if by_host is None:
                templates = _iter_templates(part["template"])
            else:
                templates = (
                    by_host.get(host, {}) for host in to_python_strings(part["host"])
                )
            pages = zip(
                to_python_strings(part["html"]),
                templates,
                *(part[name].to_pylist() for name in carried),
            )
            if found := [
                (*own, *row)
                for html, template, *own in pages
                for row in work(parse_page(html), template)
            ]:
                yield pa.record_batch([list(column) for column in zip(*found)], schema)

    read = dict.fromkeys([*carried, "html", "template" if by_host is None else "host"])
    return rows.select(*read).mapInArrow(work_through, columns)


def _iter_templates(column: pa.ListArray) -> Iterator[Template]:
    tokens, *fields = (
        field.to_numpy().tolist() for field in column.flatten().flatten()
    )
    entries = list(zip(tokens, map(TemplateEntry._make, zip(*fields))))
    bounds = counts_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    return (dict(entries[start:stop]) for start, stop in zip(bounds, bounds[1:]))


def _count_tokens(page: Page, _: Template) -> Iterable[tuple]:
    """Each token and its count. A start tag also has the start tag around it and a hash of the text inside it."""
    parents = {element.token: element.parent.token for element in page.elements[1:]}
    contents = dict.fromkeys([PAGE_START, *parents], 0)
    for owner, token in {(block.element.token, block.token) for block in page.blocks}:
        contents[owner] ^= token
    for token, parent in reversed(parents.items()):
        contents[parent] ^= contents[token]
    return (
        (token, n, parents.get(token), contents.get(token))
        for token, n in Counter(page.tokens).items()
    )


def _emit_class_layouts(page: Page, template: Template) -> Iterator[tuple]:
    layouts = get_class_layouts(page, template)
    weights = Slots(page, template).weights_by_token()
    for token in template.keys() & page.tokens:
        token_class, support, _ = template[token]
        if token_class in layouts:
            yield token, token_class, support, *layouts[token_class], weights[token]


def _extract_article(page: Page, template: Template) -> list[tuple]:
    return [("\n".join(Slots(page, template).article()),)]
