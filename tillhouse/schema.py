"""Schemas, keys and constraints for the twelve warehouse tables.

Parquet does not enforce constraints, so they are declared once here and the load, update and quality
jobs all derive their checks from this module.
"""

from dataclasses import dataclass
from functools import cached_property

MONEY_TYPE = "decimal(10,4)"
STORED_MARGIN_TYPE = "decimal(5,2)"

# Seed values for every new warehouse, in id order.
DEFAULT_COUNTRY = "United States"
SEGMENTS = ("Consumer", "Corporate", "Home Office")
SHIP_MODES = ("Standard Class", "Second Class", "First Class", "Same Day")

# A well-formed product id, such as GAR-HO-30000787. Unlike $, \z rejects a trailing newline.
PRODUCT_ID_PATTERN = r"^[A-Z]{3}-[A-Z]{2}-[0-9]{8}\z"

# Blank means empty or only spaces; a tab is not blank. The comparison short-circuits trim() for most values.
IS_BLANK = "{0} < '!' AND trim({0}) = ''"

MEASURES = ("quantity", "sales", "profit")
LINE_PAIR = ("order_id", "product_id")


@dataclass(frozen=True)
class Field:
    """A column definition. A derived column is computed on every write and cannot be set."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = True
    derived: bool = False


@dataclass(frozen=True)
class Rule:
    """A row-level constraint. ``fault`` is a SQL violation predicate with one placeholder per column."""

    name: str
    columns: tuple[str, ...]
    fault: str

    def broken(self, **overrides: str) -> str:
        """Return a SQL predicate that is true for violations. As in a CHECK constraint, null passes.

        ``overrides`` substitutes other expressions for columns, to validate a value before storing it.
        """
        operands = [overrides.get(column, column) for column in self.columns]
        return f"({self.fault.format(*operands)})"


def non_blank(column: str) -> Rule:
    return Rule("non_blank", (column,), IS_BLANK)


def max_length(column: str, limit: int) -> Rule:
    """Build a length rule that ignores trailing spaces, as in SQL. The cheaper byte length is checked first."""
    return Rule(
        "length",
        (column,),
        f"octet_length({{0}}) > {limit} AND length(rtrim({{0}})) > {limit}",
    )


ALLOWED_SHIP_MODE = Rule(
    "allowed_value", ("ship_mode_name",), f"{{0}} NOT IN {SHIP_MODES}"
)
PRODUCT_ID_FORMAT = Rule(
    "id_format",
    ("product_id",),
    "{0} NOT RLIKE r'" + PRODUCT_ID_PATTERN.replace("{", "{{").replace("}", "}}") + "'",
)
DATE_ORDER = Rule("date_order", ("ship_date", "order_date"), "{0} < {1}")
POSITIVE_QUANTITY = Rule("range", ("quantity",), "{0} <= 0")
NON_NEGATIVE_SALES = Rule("range", ("sales",), "{0} < 0")
# 999.995 percent is the smallest margin that overflows the stored column after rounding.
MARGIN_OVERFLOW = Rule(
    "margin_overflow", ("sales", "profit"), "{0} > 0 AND abs({1}) >= {0} * 9.99995"
)


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is its primary key; other ``<parent>_id`` fields are foreign keys.

    A table with a ``key_prefix`` uses sequential business keys such as ``ORD-000001``.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    checks: tuple[Rule, ...] = ()
    key_prefix: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def has_identity(self) -> bool:
        """Whether the primary key is a generated identity column, which cannot be updated."""
        return self.fields[0].type == "bigint"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def given_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.derived]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def keys(self) -> dict[str, tuple[str, ...]]:
        """The primary key and unique constraint columns, by rule name."""
        return {"primary_key": (self.key,)} | (
            {"unique": self.unique} if self.unique else {}
        )

    @property
    def parents(self) -> list["Table"]:
        return [table for table in TABLES.values() if table.key in self.columns[1:]]

    @property
    def children(self) -> list["Table"]:
        return [table for table in TABLES.values() if self.key in table.columns[1:]]

    @cached_property
    def rules(self) -> list[Rule]:
        """All row-level rules: not-null, length and check constraints."""
        not_null_rules = [
            Rule("not_null", (f.name,), "{0} IS NULL")
            for f in self.fields
            if f.required
        ]
        length_rules = [
            max_length(f.name, f.max_length) for f in self.fields if f.max_length
        ]
        return [*not_null_rules, *length_rules, *self.checks]


def _id(name: str) -> Field:
    return Field(name, "bigint")


def _text_field(name: str, limit: int = 50) -> Field:
    return Field(name, "string", limit)


def _lookup_table(name: str, limit: int = 50, check: Rule | None = None) -> Table:
    name_column = f"{name}_name"
    fields = (_id(f"{name}_id"), _text_field(name_column, limit))
    return Table(
        name, fields, unique=(name_column,), checks=(check or non_blank(name_column),)
    )


_TABLES_IN_DEPENDENCY_ORDER = (
    _lookup_table("region"),
    _lookup_table("country", limit=100),
    _lookup_table("category"),
    _lookup_table("segment"),
    _lookup_table("ship_mode", check=ALLOWED_SHIP_MODE),
    Table(
        "sub_category",
        (_id("sub_category_id"), _text_field("sub_category_name"), _id("category_id")),
        unique=("sub_category_name", "category_id"),
        checks=(non_blank("sub_category_name"),),
    ),
    Table(
        "state",
        (
            _id("state_id"),
            _text_field("state_name"),
            _id("country_id"),
            _id("region_id"),
        ),
        unique=("state_name", "country_id"),
    ),
    Table(
        "city",
        (_id("city_id"), _text_field("city_name", 100), _id("state_id")),
        unique=("city_name", "state_id"),
        checks=(non_blank("city_name"),),
    ),
    Table(
        "customer",
        (
            _text_field("customer_id"),
            _text_field("customer_name", 100),
            _id("segment_id"),
            _id("city_id"),
        ),
        checks=(non_blank("customer_name"),),
        key_prefix="CUST-",
    ),
    Table(
        "product",
        (
            _text_field("product_id"),
            _text_field("product_name", 255),
            _id("sub_category_id"),
        ),
        checks=(non_blank("product_name"), PRODUCT_ID_FORMAT),
    ),
    Table(
        "order",
        (
            _text_field("order_id"),
            Field("order_date", "date"),
            Field("ship_date", "date", required=False),
            _id("ship_mode_id"),
            _text_field("customer_id"),
        ),
        checks=(DATE_ORDER,),
        key_prefix="ORD-",
    ),
    Table(
        "order_product",
        (
            _id("order_product_id"),
            _text_field("order_id"),
            _text_field("product_id"),
            Field("quantity", "bigint"),
            Field("sales", MONEY_TYPE),
            Field("profit", MONEY_TYPE),
            Field("profit_margin", STORED_MARGIN_TYPE, required=False, derived=True),
        ),
        unique=LINE_PAIR,
        checks=(POSITIVE_QUANTITY, NON_NEGATIVE_SALES, MARGIN_OVERFLOW),
    ),
)

TABLES = {table.name: table for table in _TABLES_IN_DEPENDENCY_ORDER}
LOOKUP_TABLES = ("region", "country", "category", "segment", "ship_mode")
LINES = TABLES["order_product"]


def tables_by_dependency_level() -> list[list[Table]]:
    """Group the tables into topological levels, with every parent in an earlier level than its children."""
    levels, remaining = [], list(TABLES.values())
    while remaining:
        levels.append(
            [
                table
                for table in remaining
                if not any(p in remaining for p in table.parents)
            ]
        )
        remaining = [table for table in remaining if table not in levels[-1]]
    return levels
