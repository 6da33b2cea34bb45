"""Data-quality checks over staging and the mart.

Every check is a DataFrame of findings. Reports that combine many rules
build one union of small aggregates, so a single job evaluates them all.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.calendar import year_month
from ledgermart.functions.measures import SUM_MONEY
from ledgermart.functions.parse import parse_date, parse_money
from ledgermart.functions.text import clean_text
from ledgermart.operators.joins import broadcast_if_small
from ledgermart.sources.landing import extraction_date
from ledgermart.sources.tables import lineage_cut

PRIMARY_KEYS = {
    "dim_date": "date_id",
    "dim_pnl_structure": "pnl_structure_id",
    "dim_gl_account": "gl_account_id",
    "dim_vendor": "vendor_id",
    "dim_customer": "customer_id",
    "dim_project": "project_id",
    "dim_cost_center": "cost_center_id",
    "fact_gl_entries": "gl_entry_id",
    "fact_vendor_ledger_entries": "vendor_ledger_entry_id",
    "fact_customer_ledger_entries": "customer_ledger_entry_id",
    "fact_plan_costs": "plan_cost_id",
}

BUSINESS_KEYS = {
    "dim_date": ["date_value"],
    "dim_pnl_structure": ["pnl_level_00", "pnl_level_0", "pnl_level_1", "pnl_level_2", "pnl_level_3"],
    "dim_gl_account": ["gl_account_no"],
    "dim_vendor": ["vendor_no"],
    "dim_customer": ["customer_no"],
    "dim_project": ["project_no"],
    "dim_cost_center": ["cost_center_code"],
    "fact_gl_entries": ["source_entry_no"],
    "fact_vendor_ledger_entries": ["source_entry_no"],
    "fact_customer_ledger_entries": ["source_entry_no"],
}

# Referencing table -> (column, referenced dimension).
FOREIGN_KEYS = {
    "dim_gl_account": [("pnl_structure_id", "dim_pnl_structure")],
    "fact_gl_entries": [("posting_date_id", "dim_date"), ("pnl_structure_id", "dim_pnl_structure"),
                        ("gl_account_id", "dim_gl_account"), ("vendor_id", "dim_vendor"),
                        ("customer_id", "dim_customer"), ("project_id", "dim_project"),
                        ("cost_center_id", "dim_cost_center")],
    "fact_vendor_ledger_entries": [("posting_date_id", "dim_date"), ("due_date_id", "dim_date"),
                                   ("vendor_id", "dim_vendor"), ("project_id", "dim_project"),
                                   ("cost_center_id", "dim_cost_center")],
    "fact_customer_ledger_entries": [("posting_date_id", "dim_date"), ("due_date_id", "dim_date"),
                                     ("customer_id", "dim_customer"), ("project_id", "dim_project"),
                                     ("cost_center_id", "dim_cost_center")],
    "fact_plan_costs": [("plan_date_id", "dim_date"), ("pnl_structure_id", "dim_pnl_structure"),
                        ("vendor_id", "dim_vendor")],
}


def _key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is NULL (all parts NULL) or occurs more than once."""
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    wrong = (F.col("n") > 1) | F.coalesce(*[F.col(k).cast("string") for k in keys]).isNull()
    return g.agg(F.coalesce(F.sum(F.when(wrong, F.col("n"))), F.lit(0)).cast("bigint").alias("violations"))


def id_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``name, id, n``: how often each id, NULL included, occurs in each of ``columns``, from one scan."""
    ids = df.select(F.posexplode(F.array(*[F.col(c).cast("bigint") for c in columns])).alias("place", "id"))
    counts = ids.groupBy("place", "id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.array(*[F.lit(c) for c in columns])[F.col("place")].alias("name"), "id", "n")


def _fact_violations(df: DataFrame, table: str, known: DataFrame) -> DataFrame:
    """All rules of one fact: its ids are counted in one scan, then looked up in ``known`` (``dim, key``).

    Only pairs of column and id are shuffled, and references shrink to the dimension's size before that.
    """
    keys = {"primary_key": PRIMARY_KEYS[table], **{"business_key": c for c in BUSINESS_KEYS.get(table, [])}}
    rules = [F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("name"), F.lit(None).cast("string").alias("dim"))
             for rule, c in keys.items()]
    rules += [F.struct(F.lit(f"fk_{c}").alias("rule"), F.lit(c).alias("name"), F.lit(dim).alias("dim"))
              for c, dim in FOREIGN_KEYS[table]]
    rules = df.sparkSession.range(1).select(F.inline(F.array(*rules)))
    counts = id_counts(df, [*keys.values(), *[c for c, _ in FOREIGN_KEYS[table]]])
    joined = counts.join(F.broadcast(rules), "name").join(known, ["dim", "id"], "left")
    wrong = F.when(F.col("dim").isNull(), F.col("id").isNull() | (F.col("n") > 1)).otherwise(
        F.col("id").isNotNull() & F.col("known").isNull())
    found = joined.groupBy("rule").agg(F.sum(F.when(wrong, F.col("n"))).alias("n"))
    return rules.join(found, "rule", "left").select(
        F.lit(table).alias("table_name"), "rule", F.coalesce("n", F.lit(0)).cast("bigint").alias("violations"))


def check_constraints(tables: dict[str, DataFrame], rows: dict[str, int] | None = None) -> DataFrame:
    """One row per table and rule (42 in all): primary, business and foreign keys.

    Every fact is scanned once. ``rows`` are the known row counts of the tables.
    """
    dims = sorted({dim for keys in FOREIGN_KEYS.values() for _, dim in keys})
    known = None
    for dim in dims:
        ids = tables[dim].select(F.lit(dim).alias("dim"), F.col(PRIMARY_KEYS[dim]).cast("bigint").alias("id"))
        known = ids if known is None else known.unionByName(ids)
    known = known.distinct().withColumn("known", F.lit(True))
    known = broadcast_if_small(known, sum((rows or {}).get(dim, tables[dim].count() if not rows else 0) for dim in dims))

    parts = [_fact_violations(tables[t], t, known) for t in PRIMARY_KEYS if t.startswith("fact_")]
    for t in (t for t in PRIMARY_KEYS if t.startswith("dim_")):
        rules = [("primary_key", _key_violations(tables[t], [PRIMARY_KEYS[t]])),
                 ("business_key", _key_violations(tables[t], BUSINESS_KEYS[t]))]
        for column, dim in FOREIGN_KEYS.get(t, []):
            ids = known.where(F.col("dim") == dim).select(F.col("id").alias(column))
            missing = tables[t].where(F.col(column).isNotNull()).join(ids, column, "left_anti")
            rules.append((f"fk_{column}", missing.agg(F.count(F.lit(1)).alias("violations"))))
        parts += [found.select(F.lit(t).alias("table_name"), F.lit(rule).alias("rule"), "violations")
                  for rule, found in rules]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_double_entry(fact_gl: DataFrame) -> DataFrame:
    """Documents whose non-NULL amounts do not sum to 0.00 or that carry NULL amounts."""
    g = fact_gl.groupBy("document_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("amount").isNull()).alias("null_amount_lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_MONEY).alias("amount_sum"),
    )
    return g.where((F.col("amount_sum") != 0) | (F.col("null_amount_lines") > 0)).select(
        "document_no", F.col("lines").cast("bigint"), F.col("null_amount_lines").cast("bigint"), "amount_sum"
    )


def summed_fact(fact_gl: DataFrame) -> DataFrame:
    """The G/L fact with one row per combination of dimension ids; texts and entry numbers are NULL.

    Views over it have the same totals as over the fact itself, so that several of them need only one scan of it.
    """
    ids = [c for c, _ in FOREIGN_KEYS["fact_gl_entries"]]
    sums = fact_gl.groupBy(*ids).agg(F.sum("amount").cast(SUM_MONEY).alias("amount"))
    kept = {*ids, "amount"}
    return lineage_cut(sums.select(*[F.col(f.name) if f.name in kept else F.lit(None).cast(f.dataType).alias(f.name)
                                     for f in fact_gl.schema.fields]))


def reconcile_totals(staged_gl: DataFrame, fact_gl: DataFrame, dim_date: DataFrame, view_gl: DataFrame,
                     plan_actual: DataFrame) -> DataFrame:
    """G/L totals per posting month across staging, fact, G/L view and plan-versus-actual view.

    Each layer's amounts are tagged with its name and summed together.
    """
    cal = broadcast_if_small(dim_date.select(F.col("date_id").alias("_d"), F.col("year_month").alias("_ym")))
    dated = fact_gl.join(cal, F.col("posting_date_id") == F.col("_d"), "left")
    month = F.when(F.col("posting_year").isNotNull(),
                   F.format_string("%04d-%02d", F.col("posting_year"), F.col("posting_month")))
    layers = {
        "staged_amount": staged_gl.select(year_month("posting_date").alias("year_month"), "amount"),
        "fact_amount": dated.select(F.col("_ym").alias("year_month"), "amount"),
        "view_amount": view_gl.select(month.alias("year_month"), "amount"),
        "plan_view_actual": plan_actual.select(
            F.format_string("%04d-%02d", F.col("analysis_year"), F.col("analysis_month")).alias("year_month"),
            F.col("actual_amount").alias("amount")),
    }
    tagged = None
    for name, rows in layers.items():
        part = rows.groupBy("year_month").agg(F.sum("amount").cast(SUM_MONEY).alias("amount")).select(
            "year_month", F.lit(name).alias("layer"), "amount")
        tagged = part if tagged is None else tagged.unionByName(part)
    totals = tagged.groupBy("year_month").agg(*[
        F.coalesce(F.sum(F.when(F.col("layer") == name, F.col("amount"))), F.lit(0)).cast(SUM_MONEY).alias(name)
        for name in layers])
    return totals.select(
        "year_month", *layers, (F.col("staged_amount") - F.col("fact_amount")).cast(SUM_MONEY).alias("repeat_amount"),
        (F.col("fact_amount") == F.col("view_amount")).alias("agree"))


def compare_tables(full: DataFrame, incremental: DataFrame, columns: list[str]) -> DataFrame:
    """Multiset difference of two tables on ``columns`` (NULL equal to NULL).

    One row per distinct row whose copy count differs: ``side`` tells which
    table holds more copies, ``copies`` by how many. Copies count up in one
    table and down in the other, and are summed in one grouping.
    """
    counted = full.select(*columns, F.lit(1).alias("_copies")).unionByName(
        incremental.select(*columns, F.lit(-1).alias("_copies")))
    copies = F.col("_copies")
    return counted.groupBy(*columns).agg(F.sum(copies).alias("_copies")).where(copies != 0).select(
        F.when(copies > 0, "full_only").otherwise("incremental_only").alias("side"),
        F.abs(copies).cast("bigint").alias("copies"), *columns)


def unmapped_accounts(dim_gl_account: DataFrame, fact_gl: DataFrame) -> DataFrame:
    """Accounts booked but missing from the layout, with entry counts and amounts."""
    acc = dim_gl_account.where(F.col("pnl_structure_id").isNull())
    usage = fact_gl.groupBy("gl_account_id").agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("s"))
    return acc.join(usage, "gl_account_id", "left").select(
        "gl_account_no", "gl_account_name",
        F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce(F.col("s"), F.lit(0)).cast(SUM_MONEY).alias("amount_sum"),
    )


def document_vendor_conflicts(staged_vendor_ledger: DataFrame, fact_gl: DataFrame) -> DataFrame:
    """Documents with several vendors in the vendor ledger, and the vendor the G/L is charged to."""
    vl = staged_vendor_ledger.where(F.col("document_no").isNotNull())
    multi = vl.where(F.col("vendor_no").isNotNull()).groupBy("document_no").agg(
        F.count_distinct("vendor_no").alias("vendor_count"),
        F.array_sort(F.collect_set("vendor_no")).alias("vendors"),
    ).where(F.col("vendor_count") > 1)
    from ledgermart.plans.facts import document_rows

    first = document_rows(vl, "vendor_no", "v").select("document_no", F.col("v_vendor_no").alias("attributed_vendor_no"))
    gl_counts = fact_gl.where(F.col("document_no").isNotNull()).groupBy("document_no").agg(
        F.count(F.lit(1)).alias("gl_entries"))
    return (
        multi.join(first, "document_no", "left").join(gl_counts, "document_no", "left")
        .select("document_no", F.col("vendor_count").cast("bigint"), "vendors", "attributed_vendor_no",
                F.coalesce(F.col("gl_entries"), F.lit(0)).cast("bigint").alias("gl_entries"))
    )


def unmatched_plan_lines(fact_plan: DataFrame) -> DataFrame:
    """Plan lines that can never meet an actual, per reason (all three reasons always present)."""
    reasons = [("no_vendor", "vendor_id"), ("no_structure", "pnl_structure_id"), ("no_date", "plan_date_id")]
    aggs = []
    for reason, col in reasons:
        miss = F.col(col).isNull()
        aggs += [F.count_if(miss).alias(f"{reason}_n"), F.sum(F.when(miss, F.col("plan_amount"))).alias(f"{reason}_s")]
    wide = fact_plan.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(f"{r}_n").alias("n"), F.col(f"{r}_s").alias("s")) for r, _ in reasons
    ])).alias("x")
    return wide.select(stacked).select(
        F.col("x.reason").alias("reason"),
        F.col("x.n").cast("bigint").alias("lines"),
        F.coalesce(F.col("x.s"), F.lit(0)).cast(SUM_MONEY).alias("plan_amount"),
    )


def inferred_members(tables: dict[str, DataFrame], masters: dict[str, DataFrame]) -> DataFrame:
    """Dimension members without master data, with the fact rows that refer to them."""
    specs = [
        ("vendor", "dim_vendor", "vendor_id", "vendor_no", "stg_vendors"),
        ("customer", "dim_customer", "customer_id", "customer_no", "stg_customers"),
        ("project", "dim_project", "project_id", "project_no", "stg_projects"),
        ("cost_center", "dim_cost_center", "cost_center_id", "cost_center_code", "stg_cost_centers"),
    ]
    refs = None
    for fact in ("fact_gl_entries", "fact_vendor_ledger_entries", "fact_customer_ledger_entries", "fact_plan_costs"):
        counts = id_counts(tables[fact], [idc for _, _, idc, _, _ in specs if idc in tables[fact].columns])
        refs = counts if refs is None else refs.unionByName(counts)
    refs = lineage_cut(refs.groupBy("name", "id").agg(F.sum("n").alias("n")))
    out = None
    for dim_name, dim, idc, key, master in specs:
        known = masters[master].where(F.col(key).isNotNull()).select(key).distinct()
        members = tables[dim].join(known, key, "left_anti").select(idc, key)
        counted = refs.where(F.col("name") == idc).select(F.col("id").alias(idc), "n")
        part = members.join(counted, idc, "left").select(
            F.lit(dim_name).alias("dimension"), F.col(key).alias("member_key"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("fact_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_master_keys(masters: dict[str, DataFrame]) -> DataFrame:
    """Master keys held by more than one staged row, with their distinct names."""
    specs = [("vendors", "stg_vendors", "vendor_no", "vendor_name"),
             ("customers", "stg_customers", "customer_no", "customer_name"),
             ("projects", "stg_projects", "project_no", "description"),
             ("cost_centers", "stg_cost_centers", "cost_center_code", "cost_center_name")]
    out = None
    for master, table, key, name in specs:
        g = masters[table].where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(name).alias("distinct_names"))
        part = g.where(F.col("rows") > 1).select(
            F.lit(master).alias("master"), F.col(key).alias("key_value"), F.col("rows").cast("bigint"),
            F.col("distinct_names").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


QUARANTINE_RULES = ("missing_entry_no", "missing_posting_date", "bad_posting_date", "bad_amount")


def quarantine_rejected_rows(raw: DataFrame, source_table: str) -> DataFrame:
    """Landed rows whose key, posting date or amount cannot be used; one row per failed rule."""
    pd_clean = clean_text("posting_date")
    amt_clean = clean_text("amount")
    checks = F.array(
        F.when(F.col("entry_no").isNull(), F.struct(F.lit("missing_entry_no").alias("reason"),
                                                     F.lit(None).cast("string").alias("raw_value"))),
        F.when(pd_clean.isNull(), F.struct(F.lit("missing_posting_date").alias("reason"),
                                           F.col("posting_date").alias("raw_value"))),
        F.when(pd_clean.isNotNull() & parse_date(pd_clean).isNull(),
               F.struct(F.lit("bad_posting_date").alias("reason"), F.col("posting_date").alias("raw_value"))),
        F.when(amt_clean.isNotNull() & parse_money(amt_clean).isNull(),
               F.struct(F.lit("bad_amount").alias("reason"), F.col("amount").alias("raw_value"))),
    )
    return raw.select(
        F.lit(source_table).alias("source_table"), "entry_no", "extracted_at",
        F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("f"),
    ).select("source_table", "entry_no", F.col("extracted_at").cast("timestamp_ntz"),
             F.col("f.reason").alias("reason"), F.col("f.raw_value").alias("raw_value"))


def late_arrivals(raw: DataFrame, table_name: str, dates: list[_dt.date]) -> DataFrame:
    """Entries first landed by an incremental run though posted before the previous run."""
    spark = raw.sparkSession
    first_seen = (
        raw.where(F.col("entry_no").isNotNull())
        .withColumn("_run", extraction_date())
        .groupBy("entry_no")
        .agg(F.min(F.struct(F.col("_run"), F.col("posting_date"), F.col("amount"))).alias("f"))
        .select("entry_no", F.col("f._run").alias("run"), F.col("f.posting_date").alias("pd"), F.col("f.amount").alias("amt"))
    )
    runs = spark.createDataFrame(
        [(d, p) for p, d in zip(dates, dates[1:])], "extraction_date date, previous date"
    )
    runs = F.broadcast(runs)
    posted = parse_date(clean_text("pd"))
    j = first_seen.join(runs, first_seen["run"] == runs["extraction_date"], "inner")
    late = posted < F.col("previous")
    agg = j.groupBy("extraction_date").agg(
        F.count(F.lit(1)).alias("new_entries"),
        F.count_if(late).alias("late_entries"),
        F.sum(F.when(late, parse_money(clean_text("amt")))).alias("late_amount"),
    )
    return runs.join(agg, "extraction_date", "left").select(
        F.lit(table_name).alias("table_name"), "extraction_date",
        F.coalesce("new_entries", F.lit(0)).cast("bigint").alias("new_entries"),
        F.coalesce("late_entries", F.lit(0)).cast("bigint").alias("late_entries"),
        F.coalesce("late_amount", F.lit(0)).cast(SUM_MONEY).alias("late_amount"),
    )



def reversal_pairs(staged_gl: DataFrame) -> DataFrame:
    """Reversed G/L entries with their reversing entry, so broken or unbalanced reversals are visible.

    Entries are deduplicated by entry number as in the G/L fact. One row per
    entry with a reversing entry number: whether that partner is staged,
    whether it points back, its amount and the pair's net amount.
    """
    from ledgermart.operators.ranking import dedupe_entries

    entries = dedupe_entries(staged_gl)
    reversed_ = entries.where(F.col("reversed_by_entry_no").isNotNull()).select(
        "entry_no", "reversed_by_entry_no", "posting_date", "gl_account_no", "amount")
    partners = entries.select(
        F.col("entry_no").alias("_pe"), F.col("reversed_entry_no").alias("_back"), F.col("amount").alias("_pa"))
    j = reversed_.join(partners, reversed_["reversed_by_entry_no"] == partners["_pe"], "left")
    return j.select(
        "entry_no", "reversed_by_entry_no", "posting_date", "gl_account_no", "amount",
        F.col("_pe").isNotNull().alias("partner_found"),
        F.coalesce(F.col("_back") == F.col("entry_no"), F.lit(False)).alias("partner_points_back"),
        F.col("_pa").alias("partner_amount"),
        (F.col("amount") + F.col("_pa")).cast(SUM_MONEY).alias("net_amount"),
    )
