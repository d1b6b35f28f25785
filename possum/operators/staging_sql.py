"""Reference SQL (DuckDB dialect) for the staged and fact lines.

Tests run these statements in DuckDB over the raw tables, registered as
views under their own names, and compare the rows with the Spark results.
They state the rules a second time, independently of the Spark code.
"""

# Staged lines of the three feeds, as a CTE named ``staged``.
STAGED_CTE = r"""
staged AS (
  SELECT c.transaction_id, 'clover' AS source_pos, CAST(c.location_id AS BIGINT) AS location_id,
         c.item_name AS source_item_name, m.master_item_id, c.quantity,
         CAST(CAST(c.amount_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS amount,
         CAST(CAST(c.txn_date AS VARCHAR) || ' ' || c.txn_time AS TIMESTAMP) AS transaction_ts,
         NULLIF(regexp_replace(c.payment_method, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS payment_method
  FROM clover_transactions c LEFT JOIN master_items m ON c.item_name = m.clover_name
  UNION ALL
  SELECT s.transaction_id, 'square', CAST(s.location_id AS BIGINT), s.item_name, m.master_item_id, s.quantity,
         CAST(s.amount AS DECIMAL(10,2)), CAST(s.transaction_at AS TIMESTAMP),
         NULLIF(regexp_replace(s.payment_method, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '')
  FROM square_transactions s LEFT JOIN master_items m ON s.item_name = m.square_name
  UNION ALL
  SELECT t.transaction_id, 'toast', CAST(t.location_id AS BIGINT), t.item_name, m.master_item_id, t.quantity,
         CAST(t.amount AS DECIMAL(10,2)), timezone('UTC', CAST(t.transaction_ts AS TIMESTAMPTZ)),
         NULLIF(regexp_replace(t.payment_method, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '')
  FROM toast_transactions t LEFT JOIN master_items m ON t.item_name = m.toast_name
)"""

# Fact lines, as a CTE named ``fact`` (needs ``staged``).
FACT_CTE = r"""
fact AS (
  SELECT transaction_id, source_pos, location_id, master_item_id, quantity, amount,
         transaction_ts, payment_method
  FROM staged WHERE master_item_id IS NOT NULL
)"""

FACT_WITH = "WITH " + STAGED_CTE + "," + FACT_CTE + "\n"

STAGE_POS_TRANSACTIONS_SQL = "WITH " + STAGED_CTE + "\nSELECT * FROM staged"


def vendor_lines_sql(vendor: str) -> str:
    """Staged lines of one vendor."""
    return "WITH " + STAGED_CTE + f"\nSELECT * FROM staged WHERE source_pos = '{vendor}'"


NORMALIZE_CLOVER_LINES_SQL = vendor_lines_sql("clover")
NORMALIZE_SQUARE_LINES_SQL = vendor_lines_sql("square")
NORMALIZE_TOAST_LINES_SQL = vendor_lines_sql("toast")

FACT_SALES_SQL = FACT_WITH + "SELECT * FROM fact"

ITEM_ALIAS_MAP_SQL = """
SELECT 'clover' AS source_pos, clover_name AS source_item_name, master_item_id FROM master_items
UNION ALL SELECT 'square', square_name, master_item_id FROM master_items
UNION ALL SELECT 'toast', toast_name, master_item_id FROM master_items
"""
