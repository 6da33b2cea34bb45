"""Dimension edge cases on small made-up frames, and the two file scans on files made in the test."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgermart.plans import contracts as C
from ledgermart.plans import dimensions as D
from ledgermart.plans.facts import Dims, fact_plan_costs
from ledgermart.sources.odata import odata_page_scan
from ledgermart.sources.workbook import sheet_records, workbook_files, workbook_scan

LOADED = dt.datetime(2026, 1, 1)


def frame(spark, contract, rows):
    cols = contract.staged_columns()
    full = [tuple({"source_system": contract.source_system, "loaded_at": LOADED, **r}.get(c) for c in cols)
            for r in rows]
    return spark.createDataFrame(full, contract.ddl())


def register(spark, **rows):
    """The register of members of the given ledger and plan frames; the others are empty."""
    tables = {"gl": C.GL_ENTRIES, "vendor_ledger": C.VENDOR_LEDGER, "customer_ledger": C.CUSTOMER_LEDGER,
              "plan": C.PLAN_VALUES}
    return D.register_members(**{name: rows.get(name, frame(spark, c, [])) for name, c in tables.items()})


def test_vendor_master_prefers_named_then_smallest_name(spark):
    vendors = frame(spark, C.VENDORS, [{"vendor_no": "V1", "vendor_name": None, "post_code": "1"},
                                       {"vendor_no": "V1", "vendor_name": "Zeta", "post_code": "2"},
                                       {"vendor_no": "V1", "vendor_name": "Alpha", "post_code": "3"}])
    row = D.dim_vendor(vendors, register(spark), max_rows=10).collect()
    assert [(r["vendor_no"], r["vendor_name"], r["post_code"], r["vendor_id"]) for r in row] == [("V1", "Alpha", "3", 1)]


def test_inferred_names_use_binary_order(spark):
    vl = frame(spark, C.VENDOR_LEDGER, [{"entry_no": 1, "vendor_no": "V9", "vendor_name": "Zeder"},
                                        {"entry_no": 2, "vendor_no": "V9", "vendor_name": "apfel"}])
    out = D.dim_vendor(frame(spark, C.VENDORS, []), register(spark, vendor_ledger=vl), max_rows=10).collect()
    assert [(r["vendor_no"], r["vendor_name"], r["blocked"]) for r in out] == [("V9", "apfel", None)]


def test_ledger_only_customer_with_two_names_gives_one_row(spark):
    cl = frame(spark, C.CUSTOMER_LEDGER, [{"entry_no": 1, "customer_no": "C1", "customer_name": "A"},
                                          {"entry_no": 2, "customer_no": "C1", "customer_name": "B"}])
    out = D.dim_customer(frame(spark, C.CUSTOMERS, []), register(spark, customer_ledger=cl), max_rows=10).collect()
    assert [(r["customer_no"], r["customer_name"]) for r in out] == [("C1", "B")]


def test_layout_account_without_name_is_not_named_from_the_ledger(spark):
    layout = frame(spark, C.PNL_LAYOUT, [{"gl_account_no": "4000", "pnl_level_1": "Output"}])
    gl = frame(spark, C.GL_ENTRIES, [{"entry_no": 1, "gl_account_no": "4000", "gl_account_name": "Sales"},
                                     {"entry_no": 2, "gl_account_no": "1600", "gl_account_name": "Payables"}])
    pnl = D.dim_pnl_structure(layout, frame(spark, C.PLAN_VALUES, []), max_rows=10)
    got = {r["gl_account_no"]: (r["gl_account_name"], r["pnl_structure_id"])
           for r in D.dim_gl_account(layout, register(spark, gl=gl), pnl, max_rows=10).collect()}
    assert got == {"4000": (None, 1), "1600": ("Payables", None)}


def test_plan_line_under_two_parents_goes_to_the_lower_id_once(spark):
    layout = frame(spark, C.PNL_LAYOUT, [
        {"gl_account_no": "5000", "pnl_level_00": "A", "pnl_level_1": "Opex", "pnl_level_2": "IT", "pnl_level_3": "Cloud"},
        {"gl_account_no": "5001", "pnl_level_00": "B", "pnl_level_1": "Opex", "pnl_level_2": "IT", "pnl_level_3": "Cloud"}])
    plan = frame(spark, C.PLAN_VALUES, [{"pnl_level_1": "Opex", "pnl_level_2": "IT", "pnl_level_3": "Cloud",
                                         "plan_date": dt.date(2026, 1, 1), "plan_amount": Decimal(10)}])
    pnl = D.dim_pnl_structure(layout, plan, max_rows=10)
    ids = {r["pnl_level_00"]: r["pnl_structure_id"] for r in pnl.collect()}
    cal = D.dim_date(spark, register(spark, plan=plan), dt.date(2024, 1, 1))
    vendors = D.dim_vendor(frame(spark, C.VENDORS, []), register(spark, plan=plan), max_rows=10)
    dims = Dims({"dim_pnl_structure": pnl, "dim_date": cal, "dim_vendor": vendors}, {})
    facts = fact_plan_costs(plan, dims).collect()
    assert len(facts) == 1 and facts[0]["pnl_structure_id"] == ids["A"] < ids["B"]


def test_calendar_is_empty_without_dates_or_before_the_floor(spark):
    assert D.dim_date(spark, register(spark), dt.date(2024, 1, 1)).count() == 0
    early = frame(spark, C.GL_ENTRIES, [{"entry_no": 1, "posting_date": dt.date(2023, 5, 1)}])
    assert D.dim_date(spark, register(spark, gl=early), dt.date(2024, 1, 1)).count() == 0


def _xlsx(rows: list[list[str]], numeric: set[tuple[int, int]]) -> bytes:
    # A made-up one-sheet workbook; cells in `numeric` are stored as numbers, the rest as inline text.
    def ref(r, c):
        return f"{chr(65 + c)}{r + 1}"

    cells = []
    for r, row in enumerate(rows):
        parts = []
        for c, v in enumerate(row):
            if v is None:
                continue
            if (r, c) in numeric:
                parts.append(f'<c r="{ref(r, c)}"><v>{v}</v></c>')
            else:
                parts.append(f'<c r="{ref(r, c)}" t="inlineStr"><is><t>{v}</t></is></c>')
        cells.append(f'<row r="{r + 1}">{"".join(parts)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                                      "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(cells)}</sheetData></worksheet>")
    return buf.getvalue()


def test_numeric_account_cells_read_without_fraction(tmp_path, spark):
    content = _xlsx([["Sachkonto", "Kontoname"], ["4400", "Erlöse"], [None, "Leer"], ["4400.0", None]],
                    numeric={(1, 0), (3, 0)})
    assert list(sheet_records(content)) == [
        (2, {"Sachkonto": "4400", "Kontoname": "Erlöse"}), (3, {"Sachkonto": None, "Kontoname": "Leer"}),
        (4, {"Sachkonto": "4400", "Kontoname": None})]
    (tmp_path / "layout.xlsx").write_bytes(content)
    rows = workbook_scan(workbook_files(spark, str(tmp_path))).orderBy("sheet_row").collect()
    assert [(r["sheet_row"], r["cells"]["Sachkonto"]) for r in rows] == [(2, "4400"), (3, None), (4, "4400")]


def test_long_sheets_are_read_in_batches(spark, monkeypatch):
    monkeypatch.setattr("ledgermart.sources.workbook.BATCH_ROWS", 7)
    rows = [["A", None], *[[f"a{k}", "beyond" if k == 3 else None] for k in range(40)], [None, None]]
    files = spark.createDataFrame([("x/one.xlsx", _xlsx(rows, set())), ("two.xlsx", _xlsx([], set()))],
                                  "path string, content binary")
    found = {r.sheet_row: r.cells for r in workbook_scan(files).collect()}
    assert found == {k + 2: {"A": f"a{k}"} | ({"column_2": "beyond"} if k == 3 else {}) for k in range(40)}


def test_page_without_value_adds_nothing(tmp_path, spark):
    # Made-up page documents: two records, then an empty page and one without a value array.
    pages = [{"value": [{"@odata.etag": "x", "Entry_No": 1, "Amount": 120.5, "Reversed": False},
                        {"@odata.etag": "y", "Entry_No": 2, "Amount": None, "Reversed": True}],
              "@odata.nextLink": "p2"},
             {"value": []},
             {"@odata.nextLink": "p4"}]
    (tmp_path / "pages.json").write_text("\n".join(json.dumps(p) for p in pages))
    fields = ["@odata.etag", "Entry_No", "Amount", "Reversed", "Absent"]
    found = odata_page_scan(spark, str(tmp_path), fields)
    out = found.orderBy("Entry_No").collect()
    assert [(r["@odata.etag"], r["Entry_No"], r["Amount"], r["Reversed"], r["Absent"]) for r in out] == [
        ("x", "1", "120.5", "false", None), ("y", "2", None, "true", None)]
    assert found.columns == ["page_file", "position", *fields]


def test_blank_key_rows_stay_in_staging_but_not_in_members(spark):
    vendors = frame(spark, C.VENDORS, [{"vendor_no": None, "vendor_name": "Nameless"}, {"vendor_no": "V1"}])
    assert vendors.count() == 2
    out = D.dim_vendor(vendors, register(spark), max_rows=10)
    assert [r["vendor_no"] for r in out.collect()] == ["V1"]
    assert out.where(F.col("vendor_name").isNotNull()).count() == 0


def test_vendor_merge_laws(spark, small_dir):
    from ledgermart.plans import jobs
    from ledgermart.plans.dimensions import vendor_master_members
    from ledgermart.plans.merge import merge_vendors

    loaded = jobs.full_load(spark, small_dir)
    target = loaded.mart("dim_vendor")
    incoming = vendor_master_members(loaded.staging("stg_vendors"))
    once = merge_vendors(target, incoming).cache()
    twice = merge_vendors(once, incoming)
    assert once.exceptAll(target).count() == 0 and target.exceptAll(once).count() == 0
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_new_vendors_are_numbered_above_the_target(spark):
    target = spark.createDataFrame([(1, "V1", "Alpha"), (5, "V5", None)], "vendor_id int, vendor_no string, vendor_name string")
    for col in ("search_name", "post_code", "country_region_code", "phone_no"):
        target = target.withColumn(col, F.lit(None).cast("string"))
    target = target.withColumn("blocked", F.lit(None).cast("boolean"))
    incoming = target.where("vendor_no = 'V5'").withColumn("vendor_name", F.lit("Epsilon")).drop("vendor_id")
    incoming = incoming.unionByName(incoming.withColumn("vendor_no", F.lit("V3")).withColumn("vendor_name", F.lit("C")))
    incoming = incoming.unionByName(incoming.where("vendor_no = 'V3'").withColumn("vendor_no", F.lit("V2")))
    from ledgermart.plans.merge import merge_vendors

    got = sorted((r["vendor_id"], r["vendor_no"], r["vendor_name"]) for r in merge_vendors(target, incoming).collect())
    assert got == [(1, "V1", "Alpha"), (5, "V5", "Epsilon"), (6, "V2", "C"), (7, "V3", "C")]


def test_a_dimension_alone_equals_that_of_a_full_load(spark, small_dir, monkeypatch):
    from ledgermart.plans import jobs

    loaded = jobs.full_load(spark, small_dir)
    monkeypatch.setattr(jobs, "full_load", None)  # one dimension needs no load of the mart
    for name in ("dim_date", "dim_pnl_structure", "dim_gl_account", "dim_vendor", "dim_customer", "dim_project",
                 "dim_cost_center"):
        alone = getattr(jobs, name)(spark, small_dir)
        assert alone.columns == loaded.mart(name).columns
        assert sorted(map(repr, alone.collect())) == sorted(map(repr, loaded.mart(name).collect()))
