import logging
from collections import defaultdict

from tests.support import plain
from tests.support.compare import row_multiset
from tests.support.shops import read_dataset
from tillhouse.ingest.csv_lines import ingest_feed_csv
from tillhouse.ingest.feed import validate_feed
from tillhouse.ingest.preview import product_identity_groups
from tillhouse.plans.csv_load import load_csv_to_reports
from tillhouse.plans.migration import load_warehouse, load_warehouse_direct
from tillhouse.reports.ad_hoc import query_warehouse
from tillhouse.reports.profitability import sales_by_region
from tillhouse.sources.inputs import FEED_COLUMNS
from tillhouse.sources.warehouse import Warehouse


def split_csv_strict(text: str) -> list[str] | None:
    """Parse a CSV record character by character. Return None if it violates strict quoting rules."""
    fields, state = [""], "start"
    for character in text:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character in '"\r\n' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def parse_line(text: str | None) -> tuple:
    fields = None if text is None else split_csv_strict(text.removesuffix("\r"))
    if fields is None or len(fields) != 8:
        return ("malformed", *[None] * 8)
    *text_fields, sales, quantity, profit = (field or None for field in fields)
    try:
        sales, profit = (
            amount and plain.to_decimal(amount) for amount in (sales, profit)
        )
        quantity = quantity and plain.to_integer(quantity, bits=32)
    except ValueError:
        return ("bad_number", *[None] * 8)
    if (
        any(map(plain.is_blank, text_fields))
        or (quantity is not None and quantity <= 0)
        or (sales or 0) < 0
    ):
        status = "invalid"
    else:
        status = (
            "too_long"
            if any(map(plain.is_too_long, text_fields, FEED_COLUMNS))
            else "staged"
        )
    return (status, *text_fields, sales, quantity, profit)


def test_csv_ingestion_matches_reference_parser(spark, source, target, caplog):
    lines = {
        tuple(line.values())
        for line in read_dataset(source, "feed_csv")
        if line["line_no"] > 1
    }
    expected = [
        (file_name, line_no, *parse_line(text)) for file_name, line_no, text in lines
    ]
    with caplog.at_level(logging.INFO, "tillhouse"):
        assert row_multiset(ingest_feed_csv(spark, source, target)) == row_multiset(
            expected
        )

    skipped = [
        (text, status)
        for (*_, text), (_, _, status, *_) in zip(lines, expected)
        if status != "staged"
    ]
    assert row_multiset(
        Warehouse(spark, target)["rejected_csv"].select("line_text", "status")
    ) == row_multiset(skipped)
    assert (
        f"{len(lines) - len(skipped)} records accepted, {len(skipped)} skipped"
        in caplog.text
    )


def test_csv_line_numbers_are_preserved_across_file_splits(spark, tmp_path, set_conf):
    set_conf({"spark.sql.files.maxPartitionBytes": "700"})
    # The malformed lines are synthetic.
    malformed = ["", '"North,open quote', "a\rb"]
    good = [
        f'North,GAR-HO-{n:08d},Garden,Hoses,"Hose, {n}""",1.5,{n},0\r'
        for n in range(60)
    ]
    files = {
        "a b+c%.csv": ["\ufeffheader", *good[:30], *malformed, *good[30:]],
        "short.csv": ["header", good[1]],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode() + b"\n")

    expected = [
        (name, n, *parse_line(text))
        for name, lines in files.items()
        for n, text in enumerate(lines[1:], 2)
    ]
    assert row_multiset(ingest_feed_csv(spark, str(tmp_path))) == row_multiset(expected)


def test_files_with_same_basename_remain_distinct_end_to_end(
    spark, make_source, tmp_path, target
):
    input_dir = tmp_path / "in box"
    for day, region in ((1, "North"), (2, "West")):
        (input_dir / f"day={day}").mkdir(parents=True)
        record = f"{region},GAR-HO-00000001,Garden,Hoses,Hose,{day}0,1,{day}"
        (input_dir / f"day={day}/sales.csv").write_text(f"header\n{record}\n")

    lines_df = ingest_feed_csv(spark, str(input_dir), target).select(
        "file_name", "line_no", "status"
    )
    assert row_multiset(lines_df) == row_multiset(
        [("day=1/sales.csv", 2, "staged"), ("day=2/sales.csv", 2, "staged")]
    )
    assert query_warehouse(
        spark, target, "SELECT count(*) FROM retail_staged_csv"
    ).collect() == [(2,)]
    assert Warehouse(spark, target, make_source())["region"].count() == 2

    load_warehouse_direct(spark, target, target)
    assert sales_by_region(spark, target).selectExpr(
        "sum(total_sales)", "sum(total_profit)"
    ).collect() == [(30, 3)]
    assert (
        load_warehouse(spark, target).where("table_name = 'region'").first().stored_rows
        == 2
    )


def test_csv_load_publishes_warehouse_and_report(spark, source, target):
    lines = {
        tuple(line.values())
        for line in read_dataset(source, "feed_csv")
        if line["line_no"] > 1
    }
    records = [
        record[1:]
        for record in (parse_line(text) for *_, text in lines)
        if record[0] == "staged"
    ]
    category_by_product = {}
    lines_by_category = defaultdict(list)
    for _, product, category, sub_category, *_ in sorted(
        records, key=lambda record: record[4:1:-1]
    ):
        if plain.is_valid_product_id(product):
            category_by_product.setdefault(product, (category, sub_category))
    for _, product, *_, sales, quantity, profit in records:
        line = {"sales": sales, "profit": profit}
        if (
            product in category_by_product
            and None not in (sales, quantity, profit)
            and not plain.margin_overflows(line)
        ):
            lines_by_category[category_by_product[product]].append(line)

    def build_report_row(key):
        totals = {
            name: sum(line[name] for line in lines_by_category[key] if line["sales"])
            for name in ("sales", "profit")
        }
        metrics = [
            *(
                plain.to_decimal(str(total), "0.01", 10**16)
                for total in totals.values()
            ),
            plain.raw_margin(totals),
        ]
        return (
            *key,
            list(category_by_product.values()).count(key),
            len(lines_by_category[key]),
            *(metrics if totals["sales"] else [None] * 3),
        )

    assert row_multiset(load_csv_to_reports(spark, source, target)) == row_multiset(
        map(build_report_row, {record[2:4] for record in records})
    )
    warehouse = Warehouse(spark, target)
    output_tables = ("rejected_csv", "rejected_feed", "loaded_feed")
    line_keys = [
        row_multiset(warehouse[name].select("file_name", "line_no"))
        for name in output_tables
    ]
    assert warehouse.version == 1 and line_keys[0] + line_keys[1] + line_keys[
        2
    ] == row_multiset(line[:2] for line in lines)
    assert warehouse["integrity_audit"].where("issue_count = 0").count() == 4
    assert row_multiset(spark.table("sales_by_region")) == row_multiset(
        sales_by_region(spark, target)
    )


def test_accepted_and_rejected_records_are_stored_separately(spark, source, target):
    validated_df = validate_feed(spark, source, target)
    warehouse = Warehouse(spark, target)
    assert row_multiset(warehouse["accepted_feed"]) == row_multiset(
        validated_df.where("is_valid")
    )
    assert row_multiset(warehouse["rejected_feed"]) == row_multiset(
        validated_df.where("NOT is_valid")
    )


def test_identity_groups_match_reference_graph_search(spark, source):
    names_by_id = defaultdict(set)
    ids_by_name = defaultdict(set)
    for row in read_dataset(source, "sales_feed") + read_dataset(source, "wh_product"):
        if not plain.is_blank(row["product_id"]) and not plain.is_blank(
            row["product_name"]
        ):
            names_by_id[row["product_id"]].add(row["product_name"])
            ids_by_name[row["product_name"]].add(row["product_id"])

    def find_component(product_id):
        ids, reachable_ids = set(), {product_id}
        while reachable_ids != ids:
            ids = reachable_ids
            names = {name for member in ids for name in names_by_id[member]}
            reachable_ids = {member for name in names for member in ids_by_name[name]}
        return product_id, min(ids), len(ids), len(names)

    assert row_multiset(product_identity_groups(spark, source)) == row_multiset(
        map(find_component, names_by_id)
    )
