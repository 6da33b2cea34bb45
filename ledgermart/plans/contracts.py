"""Entity contracts: target columns, their kinds and source aliases.

A contract drives :func:`ledgermart.operators.conform.conform`, which turns
any landed frame into the typed staging layout in a single ``select``.

Kinds: ``text`` (cleaned string), ``date``, ``money`` (decimal(18,2)),
``int``, ``long``, ``flag`` (true/false spellings) and ``option`` (any value
is true, blank is false).
"""

from __future__ import annotations

from dataclasses import dataclass, field

KIND_TYPES = {
    "text": "string",
    "date": "date",
    "money": "decimal(18,2)",
    "int": "int",
    "long": "bigint",
    "flag": "boolean",
    "option": "boolean",
}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = "text"
    aliases: tuple[str, ...] = ()


@dataclass(frozen=True)
class Contract:
    """Column contract of one staging table."""

    table: str
    fields: tuple[Field, ...]
    source_system: str = "NAV"
    source_system_first: bool = False
    date_column: str | None = None
    derived: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def alias_map(self) -> dict[str, str]:
        """Normalised source header -> target column."""
        m: dict[str, str] = {}
        for f in self.fields:
            m.setdefault(f.name, f.name)
            for a in f.aliases:
                m.setdefault(a, f.name)
        return m

    def staged_columns(self) -> list[str]:
        cols = self.columns
        if self.source_system_first:
            return ["source_system"] + cols + ["loaded_at"]
        return cols + ["source_system", "loaded_at"]

    def ddl(self) -> str:
        """Spark DDL of the staged table, audit columns included."""
        types = {f.name: KIND_TYPES[f.kind] for f in self.fields}
        types["source_system"] = "string"
        types["loaded_at"] = "timestamp_ntz"
        return ", ".join(f"`{c}` {types[c]}" for c in self.staged_columns())


def _f(name: str, kind: str = "text", *aliases: str) -> Field:
    return Field(name, kind, tuple(aliases))


_LEVEL_ALIASES = {n: (f"level_{n}", f"guv_level_{n}") for n in ("00", "0", "1", "2", "3")}

GL_ENTRIES = Contract(
    "stg_gl_ledger_entries",
    (
        _f("entry_no", "long"),
        _f("posting_date", "date"),
        _f("document_no"),
        _f("document_type"),
        _f("gl_account_no", "text", "g_l_account_no"),
        _f("gl_account_name", "text", "g_l_account_name"),
        _f("description"),
        _f("amount", "money"),
        _f("job_no"),
        _f("global_dimension_1_code"),
        _f("global_dimension_2_code"),
        _f("dimension_set_id", "int"),
        _f("source_code"),
        _f("reason_code"),
        _f("gen_posting_type"),
        _f("gen_bus_posting_group"),
        _f("gen_prod_posting_group"),
        _f("external_document_no"),
        _f("user_id"),
        _f("reversed", "flag"),
        _f("reversed_by_entry_no", "long"),
        _f("reversed_entry_no", "long"),
    ),
    date_column="posting_date",
)

VENDOR_LEDGER = Contract(
    "stg_vendor_ledger_entries",
    (
        _f("entry_no", "long"),
        _f("vendor_no"),
        _f("vendor_name"),
        _f("posting_date", "date"),
        _f("document_no"),
        _f("external_document_no"),
        _f("description"),
        _f("amount", "money"),
        _f("amount_lcy", "money"),
        _f("remaining_amount", "money"),
        _f("remaining_amount_lcy", "money", "remaining_amt_lcy"),
        _f("global_dimension_1_code"),
        _f("global_dimension_2_code"),
        _f("dimension_set_id", "int"),
        _f("document_type"),
        _f("currency_code"),
        _f("due_date", "date"),
        _f("open", "flag"),
    ),
    date_column="posting_date",
)

CUSTOMER_LEDGER = Contract(
    "stg_customer_ledger_entries",
    (
        _f("entry_no", "long"),
        _f("customer_no"),
        _f("customer_name"),
        _f("posting_date", "date"),
        _f("document_no"),
        _f("external_document_no"),
        _f("description"),
        _f("amount", "money"),
        _f("amount_lcy", "money"),
        _f("remaining_amount", "money", "remaining_amt"),
        _f("remaining_amount_lcy", "money", "remaining_amt_lcy"),
        _f("sales_lcy", "money"),
        _f("global_dimension_1_code"),
        _f("global_dimension_2_code"),
        _f("dimension_set_id", "int"),
        _f("document_type"),
        _f("currency_code"),
        _f("due_date", "date"),
        _f("open", "flag"),
    ),
    date_column="posting_date",
)

VENDORS = Contract(
    "stg_vendors",
    (
        _f("vendor_no", "text", "no", "no_", "number"),
        _f("vendor_name", "text", "name"),
        _f("search_name"),
        _f("post_code"),
        _f("country_region_code"),
        _f("phone_no", "text", "phone_no_"),
        _f("blocked", "option"),
    ),
)

CUSTOMERS = Contract(
    "stg_customers",
    (
        _f("customer_no", "text", "no", "no_", "number"),
        _f("customer_name", "text", "name"),
        _f("phone_no", "text", "phone_no_"),
    ),
)

PROJECTS = Contract(
    "stg_projects",
    (
        _f("project_no", "text", "no", "no_"),
        _f("description", "text", "name"),
        _f("status"),
        _f("project_manager_resource_no", "text", "person_responsible", "project_manager"),
        _f("project_manager_name", "text", "kvsresponsible_name", "kvs_responsible_name"),
        _f("customer_no", "text", "bill_to_customer_no"),
        _f("starting_date", "date", "kvspsa_starting_date"),
        _f("ending_date", "date", "kvspsa_ending_date"),
    ),
)

COST_CENTERS = Contract(
    "stg_cost_centers",
    (
        _f("cost_center_code", "text", "code"),
        _f("cost_center_name", "text", "name", "name_2"),
        _f("line_type"),
        _f("totaling"),
        _f("sorting_order", "int"),
        _f("net_change", "money"),
        _f("balance_at_date", "money"),
        _f("balance_to_allocate", "money"),
        _f("cost_subtype"),
        _f("responsible_person"),
        _f("blocked", "flag"),
        _f("new_page", "flag"),
        _f("blank_line", "flag"),
        _f("comment"),
        _f("cost_type_filter"),
        _f("date_filter"),
    ),
)

PNL_LAYOUT = Contract(
    "stg_financial_statement_layout",
    (
        _f("gl_account_no", "text", "sachkonten", "sachkonto", "g_l_account_no"),
        _f("gl_account_name", "text", "kontoname", "name"),
        _f("pnl_level_00", "text", *_LEVEL_ALIASES["00"]),
        _f("pnl_level_0", "text", *_LEVEL_ALIASES["0"]),
        _f("pnl_level_1", "text", *_LEVEL_ALIASES["1"]),
        _f("pnl_level_2", "text", *_LEVEL_ALIASES["2"]),
        _f("pnl_level_3", "text", *_LEVEL_ALIASES["3"]),
    ),
    source_system="EXCEL",
    source_system_first=True,
)

PLAN_VALUES = Contract(
    "stg_plan_values",
    (
        _f("pnl_level_1", "text", *_LEVEL_ALIASES["1"]),
        _f("pnl_level_2", "text", *_LEVEL_ALIASES["2"]),
        _f("pnl_level_3", "text", *_LEVEL_ALIASES["3"]),
        _f("vendor_no", "text", "kreditor_nr", "kreditor"),
        _f("vendor_name", "text", "kreditor_name"),
        _f("frequency", "text", "frequenz"),
        _f("plan_date", "date", "datum"),
        _f("plan_year", "int", "jahr"),
        _f("plan_month", "int", "monat"),
        _f("plan_amount", "money", "betrag", "amount"),
    ),
    source_system="EXCEL",
    derived={"plan_year": ("year", "plan_date"), "plan_month": ("month", "plan_date")},
)

# Landing table -> contract, in load order.
ENTITIES = {
    "gl_entries_raw": GL_ENTRIES,
    "vendor_entries_raw": VENDOR_LEDGER,
    "customer_entries_raw": CUSTOMER_LEDGER,
    "vendor_master": VENDORS,
    "customer_master": CUSTOMERS,
    "project_master": PROJECTS,
    "cost_center_master": COST_CENTERS,
    "pnl_layout": PNL_LAYOUT,
    "plan_lines": PLAN_VALUES,
}

LEDGER_LANDINGS = ("gl_entries_raw", "vendor_entries_raw", "customer_entries_raw")
