"""Parse quotes from the market portal's saved result pages.

Pages are parsed before deduplication, so only the extracted cells are deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.markup import clean_markup, elements, first_element, text_of
from furrow.functions.numbers import printed_number
from furrow.operators.columns import computed_once
from furrow.operators.layout import repartition_small_input
from furrow.schemas import PAIR_KEY
from furrow.sources.tables import Tables

CAPTURE_ORDER = ("captured_at", "capture_id")

_TEXT_CELLS = ("market", "variety", "grade")
# Maps each output column to its lowercase table header.
_NUMBER_HEADERS = {
    "min_price": "min price",
    "max_price": "max price",
    "modal_price": "modal price",
    "arrival": "arrivals",
}


@dataclass(frozen=True)
class PageLayout:
    """Expected layout of a result page. Cell positions are zero-based."""

    no_data_heading: str = "No Data Available"
    cells_per_quote: int = 7
    modal_price_cell: int = 3
    arrival_cell: int = 6


PORTAL_LAYOUT = PageLayout()


def _with_first_table(pages: DataFrame, layout: PageLayout) -> DataFrame:
    """Add a ``no_data`` flag for the no-data heading, and a ``table`` column with the first table's markup."""
    markup = F.col("markup")
    return computed_once(
        repartition_small_input(pages).withColumn(
            "markup", clean_markup(F.col("html"))
        ),
        no_data=F.exists(
            elements(markup, "h3"),
            lambda heading: text_of(heading).contains(layout.no_data_heading),
        ),
        table=first_element(markup, "table"),
    )


def _extract_table_body(table: Column) -> Column:
    """Return the table's body markup, excluding the header and footer."""
    return F.array_join(elements(table, "tbody"), "")


def _extract_headers(table: Column) -> Column:
    return F.transform(elements(table, "th"), lambda header: F.lower(text_of(header)))


def _find_header_index(header: str, headers: Column) -> Column:
    """Return the zero-based index of ``header``, or -1 (which matches no cell) if it is missing."""
    return F.array_position(headers, header).cast("int") - 1


def _extract_first_row_cells(table: Column) -> Column:
    return elements(first_element(_extract_table_body(table), "tr"), "td")


def _extract_cell_texts(cells: Column, positions: Column) -> Column:
    """Return the cell text at each index in ``positions``, or null where the index is out of range."""
    return F.transform(positions, lambda position: text_of(F.get(cells, position)))


def parse_latest_quotes(
    pages: DataFrame, layout: PageLayout = PORTAL_LAYOUT
) -> DataFrame:
    """Return each page's ``status`` and, if it is ``ok``, the price and arrival text from the first row.

    Cells are selected by position, regardless of their headers. Duplicate rows are kept.
    """
    cells = F.col("cells")
    status = (
        F.when(F.isnull("html"), "error")
        .when(F.col("no_data"), "no_data")
        .when(F.isnull("table"), "no_table")
        .when(cells.isNull(), "no_rows")
        .when(F.size(cells) < layout.cells_per_quote, "short_row")
        .otherwise("ok")
    )
    texts = F.when(
        status == "ok",
        _extract_cell_texts(
            cells, F.lit([layout.modal_price_cell, layout.arrival_cell])
        ),
    )
    return (
        computed_once(
            _with_first_table(pages, layout),
            cells=_extract_first_row_cells(F.col("table")),
        )
        .transform(computed_once, status=status, texts=texts)
        .select(
            "capture_id",
            "captured_at",
            *PAIR_KEY,
            "status",
            F.col("texts")[0].alias("modal_price_text"),
            F.col("texts")[1].alias("arrival_text"),
        )
    )


def parse_all_quotes(pages: DataFrame, layout: PageLayout = PORTAL_LAYOUT) -> DataFrame:
    """Parse every complete row of each page's first table, locating numeric columns by header, not position."""
    table, texts = F.col("table"), F.col("texts")
    numeric_positions = (
        _find_header_index(header, F.col("headers"))
        for header in _NUMBER_HEADERS.values()
    )
    return (
        _with_first_table(pages, layout)
        .filter(~F.col("no_data"))
        .withColumn("headers", _extract_headers(table))
        .transform(
            computed_once,
            positions=F.array(*map(F.lit, range(len(_TEXT_CELLS))), *numeric_positions),
        )
        .select(
            "capture_id",
            *PAIR_KEY,
            "positions",
            F.posexplode(elements(_extract_table_body(table), "tr")).alias(
                "index", "row"
            ),
        )
        .transform(computed_once, cells=elements(F.col("row"), "td"))
        .filter(F.size("cells") >= layout.cells_per_quote)
        .transform(
            computed_once, texts=_extract_cell_texts(F.col("cells"), F.col("positions"))
        )
        .select(
            "capture_id",
            (F.col("index") + 1).alias("row_no"),
            *PAIR_KEY,
            *(texts[index].alias(name) for index, name in enumerate(_TEXT_CELLS)),
            *(
                printed_number(texts[index]).alias(name)
                for index, name in enumerate(_NUMBER_HEADERS, len(_TEXT_CELLS))
            ),
        )
        .distinct()
    )


def parse_first_row_prices(
    pages: DataFrame, layout: PageLayout = PORTAL_LAYOUT
) -> DataFrame:
    """Parse the first row's modal price both ``by_position`` and ``by_header`` for each page with a quote."""
    table = F.col("table")
    header_index = F.col("header_cell")
    texts = _extract_cell_texts(
        F.col("cells"), F.array(F.lit(layout.modal_price_cell), header_index)
    )
    return (
        computed_once(
            _with_first_table(pages, layout).filter(~F.col("no_data")),
            cells=_extract_first_row_cells(table),
        )
        .filter(F.size("cells") >= layout.cells_per_quote)
        .transform(
            computed_once,
            header_cell=_find_header_index(
                _NUMBER_HEADERS["modal_price"], _extract_headers(table)
            ),
        )
        .transform(computed_once, prices=F.transform(texts, printed_number))
        .select(
            *CAPTURE_ORDER,
            *PAIR_KEY,
            (header_index != layout.modal_price_cell).alias("is_reordered"),
            F.col("prices")[0].alias("by_position"),
            F.col("prices")[1].alias("by_header"),
        )
        .distinct()
    )


def page_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and arrival on each saved page, or the reason they are missing.

    There is one row per capture. ``status`` is ``error`` if the request failed; ``no_data`` if the page has
    the no-data heading; ``no_table``, ``no_rows`` or ``short_row`` if the first table is missing, empty or
    starts with a notice; and otherwise ``ok``. Only ``ok`` rows include the displayed price and arrival text.
    """
    return (
        parse_latest_quotes(Tables(spark, data_dir).portal_pages)
        .drop("captured_at")
        .distinct()
    )


def page_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quotes on the saved pages, with prices and arrivals parsed as numbers.

    The scraper keeps only the first row of a page. This also recovers the older rows, with ``row_no``
    giving their position in the table. Price column order varies between pages, so columns are located by
    header. Non-numeric cells, such as ``NR``, become null.
    """
    return parse_all_quotes(Tables(spark, data_dir).portal_pages)
