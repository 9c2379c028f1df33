"""Hand-made feed rows with the awkward cases, through current lines and enrichment,
against the plain-SQL version of both."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from saleslens import jobs
from tests.helpers import duck_frame, mismatches
from tests.test_enrichment import CURRENT_SQL, enriched_sql

UTC = dt.timezone.utc


def _row(i, **kw):
    # made-up order lines for the test
    base = dict(row_index=i, order_id=f"400-{i:07d}-0000001", order_date="01-15-24", status="Shipped",
                fulfilment="Platform", sales_channel="Marketplace", ship_service_level="Standard",
                style="ABC100000001", sku="ABC100000001-TU-M", asin="X000000001", category="Tunic", size="M",
                qty=1, currency="INR", amount="489.00", ship_city="Goli", ship_state="MERUPUR",
                ship_postal_code="299463", ship_country="IN", promotion_ids=None, b2b="False",
                courier_status="Shipped", courier_partner="Platform Logistics", return_reason=None,
                est_distance_km=400.0, ingested_at=dt.datetime(2024, 1, 16, 8, 0, tzinfo=UTC))
    base.update(kw)
    return base


ROWS = [
    _row(1, amount=" 135.15 "), _row(2, amount="1,049.00"), _row(3, amount="N/A"), _row(4, amount=""),
    _row(5, amount=None), _row(6, amount="-1079.00"), _row(7, amount="1e3"), _row(8, amount=".5"),
    _row(9, amount="5."), _row(10, amount="+12.345"), _row(11, amount="12225.00"),
    _row(12, order_date="02-30-24"), _row(13, order_date="2024-01-05"), _row(14, order_date="1-05-24"),
    _row(15, order_date=""), _row(16, order_date=None), _row(17, order_date="03-31-24"),
    _row(18, promotion_ids=""), _row(19, promotion_ids="IN"), _row(20, promotion_ids="PLCC"),
    _row(21, promotion_ids="ABCDE"), _row(22, promotion_ids="ABCDEF"), _row(23, promotion_ids="  flash sale  "),
    _row(24, promotion_ids="plcc loyal PRM-1"), _row(25, promotion_ids="Loyalty club PRM-2"),
    _row(26, status=None), _row(27, status="Cancelled ", qty=0, amount=None), _row(28, status="Cancelled"),
    _row(29, status="Shipped - Returned to Seller", return_reason="size_mismatch"),
    _row(30, qty=None), _row(31, qty=0), _row(32, qty=15),
    _row(33, b2b="True", ship_state="Kalindra "), _row(34, b2b=None, ship_state=None, ship_city=None),
    _row(35, fulfilment="Merchant", courier_partner="Delta Parcel", ship_service_level="Expedited"),
    _row(36, fulfilment=None, courier_partner=None, category="tunic"), _row(37, category="Unknown Wear"),
    _row(38, ship_state="vd", ship_service_level="expedited"),
    # the same line twice (a copy) and a later correction of line 40
    _row(39), _row(39), _row(40),
    _row(40, status="Shipped - Returned to Seller", return_reason="quality_issue",
         ingested_at=dt.datetime(2024, 3, 1, 9, 0, tzinfo=UTC)),
    # a second SKU over several weeks, one customer with many lines
    *[_row(100 + k, sku="XYZ100000002-CS-L", style="XYZ100000002", category="Palazzo",
           order_date=f"0{1 + k // 4}-{10 + k % 4 * 4:02d}-24", qty=1 + k % 3) for k in range(12)],
]


@pytest.fixture(scope="module")
def edge_folder(data_root):
    folder = tempfile.mkdtemp(prefix="edge-rows-")
    schema = pq.read_schema(os.path.join(data_root, "sf0.01", "order_lines.parquet"))
    pq.write_table(pa.Table.from_pylist(ROWS, schema=schema), os.path.join(folder, "order_lines.parquet"))
    for name in ["category_rates", "state_tiers", "copilot_log"]:
        shutil.copy(os.path.join(data_root, "sf0.01", f"{name}.parquet"), folder)
    return folder


def test_edge_rows_current_lines(spark, edge_folder):
    actual = jobs.load_current_lines(spark, edge_folder).toPandas()
    expected = duck_frame(edge_folder, f"WITH current_lines AS ({CURRENT_SQL}) SELECT * FROM current_lines")
    assert len(actual) == len(expected) == len({r["row_index"] for r in ROWS})
    assert mismatches(actual, expected, "row_index", columns=list(actual.columns[1:])) == {}
    by_id = actual.set_index("row_index")
    assert float(by_id.loc[1, "amount"]) == 135.15 and float(by_id.loc[2, "amount"]) == 0.0
    assert float(by_id.loc[10, "amount"]) == 12.35 and float(by_id.loc[7, "amount"]) == 0.0
    assert by_id.loc[12, "sale_date"] is None or str(by_id.loc[12, "sale_date"]) in ("None", "NaT")
    assert by_id.loc[40, "status"] == "Shipped - Returned to Seller"
    assert by_id.loc[30, "qty"] == 1


def test_edge_rows_enrichment(spark, edge_folder):
    actual = jobs.enriched_table(spark, edge_folder).toPandas()
    expected = duck_frame(edge_folder, enriched_sql("SELECT * FROM enriched"))
    assert len(actual) == len(expected)
    assert mismatches(actual, expected, "row_index", tol=1e-9) == {}
    by_id = actual.set_index("row_index")
    assert by_id.loc[23, "campaign_type"] == "Flash_Sale"
    assert by_id.loc[24, "campaign_type"] == "Flash_Sale" or by_id.loc[24, "campaign_type"] == "Loyalty"
    assert by_id.loc[19, "campaign_type"] == "Organic" and by_id.loc[21, "campaign_type"] != "Organic"
    assert by_id.loc[27, "cancellation_cost"] == 15.0 and by_id.loc[27, "profit_margin_pct"] == 0.0
    assert by_id.loc[29, "return_probability"] == 1.0
