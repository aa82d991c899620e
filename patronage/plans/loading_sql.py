"""Type conversion and validation of worksheet rows in DuckDB SQL."""

_WHITESPACE_CHARS = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TIMESTAMP_PATTERN = (
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?'"
)

_CONVERTED_ROWS = rf"""
    SELECT *, cell_a AS invoice_no, cell_b AS stock_code, cell_c AS description, cell_h AS country,
           regexp_full_match(d, {_NUMBER_PATTERN}) AS has_quantity, regexp_full_match(f, {_NUMBER_PATTERN}) AS has_price,
           CASE WHEN has_quantity THEN try_cast(try_cast(d AS DECIMAL(18, 0)) AS INT) END AS quantity,
           CASE WHEN has_price THEN try_cast(f AS DECIMAL(10, 2)) END AS unit_price,
           CASE WHEN regexp_full_match(e, {_TIMESTAMP_PATTERN}) AND e >= '0001' THEN try_cast(e AS TIMESTAMP) END AS invoice_date,
           nullif(CASE WHEN suffix(g, '.0') THEN g[:-3] ELSE g END, 'nan') AS customer_id,
           CASE WHEN e <> '' AND invoice_date IS NULL THEN 'bad_date'
                WHEN has_quantity AND quantity IS NULL OR has_price AND unit_price IS NULL THEN 'number_overflow'
                WHEN greatest(length(cell_a), length(cell_b), length(customer_id)) > 20
                     OR length(cell_c) > 255 OR length(cell_h) > 100 THEN 'text_too_long' END AS reason
    FROM (SELECT *, trim(cell_d, {_WHITESPACE_CHARS}) AS d, trim(cell_e, {_WHITESPACE_CHARS}) AS e,
                 trim(cell_f, {_WHITESPACE_CHARS}) AS f, trim(cell_g, {_WHITESPACE_CHARS}) AS g
          FROM worksheet_rows WHERE row_no > 1)"""

LINE_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"


def accepted(sheet: str, columns: str = LINE_COLUMNS) -> str:
    """Build a query for the rows of a sheet that pass validation."""
    return f"SELECT {columns} FROM ({_CONVERTED_ROWS}) WHERE sheet_name = '{sheet}' AND reason IS NULL"


LOADED_WORKSHEET_ROWS = accepted("Year 2010-2011", f"book_id, row_no, {LINE_COLUMNS}")

REJECTED_WORKSHEET_ROWS = f"""
    SELECT book_id, row_no, reason, COLUMNS('^cell_')
    FROM ({_CONVERTED_ROWS}) WHERE sheet_name = 'Year 2010-2011' AND reason IS NOT NULL"""
