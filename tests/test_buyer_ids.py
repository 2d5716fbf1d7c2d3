"""Test buyer ID repair. All IDs are synthetic."""

from decimal import Decimal

from kinseg import features, ingest
from kinseg.sources import Location, SourceConfig
from tests.support import write_table

CUSTOMERS = ["0012", "0012", "007", "07", "00A1", "000", " 55"]
# Maps each source buyer ID to its expected (status, customer ID).
VERDICTS = {
    "0012": ("known", "0012"),
    "12": ("repaired", "0012"),
    " 012  ": ("repaired", "0012"),
    "55": ("repaired", " 55"),
    "07": ("known", "07"),
    "7": ("ambiguous", None),
    "a1": ("unknown", None),
    "\t12": ("unknown", None),
    "0 12": ("unknown", None),
    "000": ("known", "000"),
    "0": ("unknown", None),
    "": ("unknown", None),
    None: ("missing", None),
}


def test_repair_resolves_unambiguous_buyer_ids_and_is_idempotent(spark, tmp_path):
    write_table(
        tmp_path,
        "customer_versions",
        [{"cstmr_id": customer_id} for customer_id in CUSTOMERS],
    )
    orders = [
        {"prnts_cstmr_id": source_id, "prf_ymd": "20240801", "ntprc_amt": Decimal(5)}
        for source_id in VERDICTS
    ]
    write_table(tmp_path, "order_history", orders * 2)

    for _ in range(2):
        rows = ingest.buyer_id_repair(
            spark, str(tmp_path), f"{tmp_path}/lake"
        ).collect()
        assert len(rows) == 2 * len(VERDICTS)
        assert {
            row.source_id: (row.status, row.prnts_cstmr_id) for row in rows
        } == VERDICTS

    repaired_source = SourceConfig(
        tables={
            "order_history": Location(
                "parquet", f"{tmp_path}/lake/orders/accepted.parquet"
            )
        }
    )
    counts_df = features.purchase_features(spark, repaired_source).select(
        "prnts_cstmr_id", "total_purchase_count"
    )
    assert dict(counts_df.collect()) == {"0012": 6, " 55": 2, "07": 2, "000": 2}
