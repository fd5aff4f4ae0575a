"""Entering a purchase invoice: header and lines become visible together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.operators.mutations import insert_rows
from inkwell.sources.snapshots import SnapshotStore
from inkwell.sources.tables import Tables


class InvoiceRejected(ValueError):
    """Raised when an invoice cannot be posted; nothing is written."""


def post_purchase_invoice(store: SnapshotStore, t: Tables, header: DataFrame, lines: DataFrame) -> str:
    """Append a purchase invoice (one or more header rows and their lines) to
    ``purchase_headers`` and ``purchase_details`` in one commit.

    The invoice is rejected before anything is written when a header's
    purchase_id already exists, or a line belongs to no header of the
    invoice, or a line key repeats. Only the new rows are written; readers of
    the store see both tables change at the same commit or not at all.
    Ids are checked against what is committed when the call begins, so a store
    takes postings from one writer at a time.
    """
    current = store.read("purchase_headers", base=t.purchase_headers)
    new_headers = insert_rows(t.purchase_headers.limit(0), header)
    new_lines = insert_rows(t.purchase_details.limit(0), lines)
    checks = new_headers.select(
        new_headers.join(current.select("purchase_id"), "purchase_id", "left_semi").agg(F.count(F.lit(1))).scalar()
        .alias("existing"),
        new_lines.join(new_headers.select("purchase_id"), "purchase_id", "left_anti").agg(F.count(F.lit(1))).scalar()
        .alias("orphans"),
        (new_lines.agg(F.count(F.lit(1))).scalar()
         - new_lines.select("purchase_id", "line_no").distinct().agg(F.count(F.lit(1))).scalar()).alias("repeats"),
    ).limit(1).first()
    if checks is not None and (checks["existing"] or checks["orphans"] or checks["repeats"]):
        raise InvoiceRejected(
            f"invoice rejected: {checks['existing']} existing ids, {checks['orphans']} lines without header, "
            f"{checks['repeats']} repeated line keys")
    return store.commit({"purchase_headers": new_headers, "purchase_details": new_lines}, mode="append")
