"""Deliveries that differ, repeat, arrive late or are cut off."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart import jobs, streaming
from starmart.plans import changes, marts, merges, pipeline, silver
from starmart.schemas import BRONZE, BRONZE_TABLES
from starmart.sources import LoadError, SnapshotStore, read_table
from starmart.sources.csv_lines import accepted_rows, parse_lines

from .conftest import data_dir

AS_OF = dt.datetime(2025, 1, 1)
LINES = "file_name string, line_no bigint, received_at timestamp, line string"


def lines_of(spark, folder, rows, file="a.csv"):
    """A made-up delivery of one file."""
    arrived = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(f"source_crm/{folder}/{file}", n, arrived, r) for n, r in enumerate(["header", *rows], 1)], LINES)


def test_late_lines_count_in_their_own_hour(spark, tmp_path):
    for n, day in enumerate((10, 6)):
        rows = [("source_erp/loc_A101/x.csv", k, dt.datetime(2024, 1, day, 5), "CU1,DE") for k in range(2, 5 + n)]
        spark.createDataFrame(rows, LINES).write.mode("append").parquet(f"{tmp_path}/inbox")
        stream = streaming.stream_table(spark, f"{tmp_path}/inbox", spark.createDataFrame([], LINES).schema)
        streaming.arrival_counts(stream, f"{tmp_path}/sink", f"{tmp_path}/ckpt").awaitTermination()
    got = streaming.latest_per_key(spark, f"{tmp_path}/sink", ["source_file", "window_start"]).collect()
    assert sorted((r.window_start.day, r.lines) for r in got) == [(6, 4), (10, 3)]


def test_refresh_sees_a_changed_delivery(spark, fresh_warehouse, tmp_path):
    def locations(count):
        lines_of(spark, "loc_A101", [f"CU{n},DE" for n in range(count)]).write.mode("overwrite").parquet(f"{tmp_path}/extract_lines.parquet")
        return {(r.layer, r.table_name): r.rows for r in jobs.warehouse_refresh(spark, str(tmp_path)).collect()}["bronze", "erp_loc_a101"]

    assert [locations(3), locations(3), locations(8)] == [3, 3, 8]


def test_customers_of_all_deliveries_stay(spark, fresh_warehouse):
    store = SnapshotStore(spark, fresh_warehouse)
    table = spark.createDataFrame([(1, "CU1", "a", "x", "S", "F", dt.date(2020, 1, 1))], BRONZE["crm_cust_info"])
    first, second = lines_of(spark, "cust_info", ["2,CU2,b,x,S,F,2020-01-01"]), lines_of(spark, "cust_info", ["3,CU3,c,x,S,F,2020-01-01", "1,CU1,old,x,S,F,2019-01-01"], "b.csv")

    def names(existing, lines):
        return {r.cst_id: r.cst_firstname for r in merges.upsert_customers(existing, lines, store, "run", AS_OF).collect()}

    assert names(table, first) == {1: "a", 2: "b"}
    assert names(table, second) == names(table, second) == names(table, first) == {1: "old", 2: "b", 3: "c"}
    changed = table.unionByName(spark.createDataFrame([(4, "CU4", "d", "x", "S", "F", None)], BRONZE["crm_cust_info"]))
    assert names(changed, first) == {1: "old", 2: "b", 3: "c", 4: "d"}


def test_versions_follow_the_last_delivery(spark, fresh_warehouse):
    store = SnapshotStore(spark, fresh_warehouse)
    table = spark.createDataFrame([], BRONZE["crm_prd_info"])
    first = lines_of(spark, "prd_info", ["1,BI-TR-A,one,5,M,2020-01-01 00:00:00,", ",BI-TR-B,none,5,M,,"])
    second = lines_of(spark, "prd_info", ["1,BI-TR-A,new,6,M,2020-01-01 00:00:00.000000,", "2,BI-TR-A,two,7,M,2021-01-01 00:00:00,"], "b.csv")
    for lines, want in ((first, {(1, 5), (None, 5)}), (second, {(1, 6), (2, 7), (None, 5)}), (first, {(1, 6), (2, 7), (None, 5)})):
        got = merges.merge_products(table, lines, store, "run", AS_OF).collect()
        assert {(r.prd_id, r.prd_cost) for r in got} == want and len(got) == len(want)


def test_sales_are_appended_once(spark, fresh_warehouse, monkeypatch):
    store = SnapshotStore(spark, fresh_warehouse)
    table = spark.createDataFrame([("SO0", "A", "1", 20240101, 20240101, 20240101, 5, 1, 5)], BRONZE["crm_sales_details"])
    deliveries = [lines_of(spark, "sales_details", [f"SO{n},A,1,20240101,20240101,20240101,5,1,5"] * 2, f"{n}.csv") for n in (1, 2)]

    def count(lines, existing=table, name="bulk"):
        return merges.append_sales(existing, name, lines, store, "run", AS_OF).count()

    with monkeypatch.context() as m:
        m.setattr(store, "commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            count(deliveries[0])
    assert [count(deliveries[0]), count(deliveries[0]), count(deliveries[1]), count(deliveries[0])] == [3, 3, 5, 5]
    assert count(deliveries[1], table.unionByName(table), "changed") == 6
    assert store.read("silver", "crm_sales_details").columns == silver.silver_sales(table, AS_OF).columns


def test_corrected_files_replace_their_lines(spark, fresh_warehouse):
    store = SnapshotStore(spark, fresh_warehouse)
    customers = spark.createDataFrame([], BRONZE["crm_cust_info"])
    first = lines_of(spark, "cust_info", [f"{n},CU{n},a,x,S,F,2020-01-01" for n in (1, 2, 3)])
    corrected = lines_of(spark, "cust_info", ["1,CU1,a,x,S,F,2020-01-01", "5,CU5,b,x,S,F,2020-01-01", "no number,CU3", "6,CU6,c,x,S,F,2020-01-01"])
    for lines, want in ((first, {1, 2, 3}), (corrected, {1, 5, 6}), (corrected, {1, 5, 6})):
        assert {r.cst_id for r in merges.upsert_customers(customers, lines, store, "run", AS_OF).collect()} == want
    sales = spark.createDataFrame([("SO0", "A", "1", 20240101, 20240101, 20240101, 5, 1, 5)], BRONZE["crm_sales_details"])
    for amounts, want in (([6, 7], [5, 6, 7]), ([6, 8, 9], [5, 6, 8, 9]), ([6, 8, 9], [5, 6, 8, 9])):
        lines = lines_of(spark, "sales_details", [f"SO1,A,1,20240101,20240101,20240101,{a},1,{a}" for a in amounts])
        assert sorted(r.sls_sales for r in merges.append_sales(sales, "bulk", lines, store, "run", AS_OF).collect()) == want


def test_two_deliveries_in_turn(spark, fresh_warehouse):
    folder = data_dir("sf0.001")
    got = {(r.delivery, r.layer, r.table_name): r.rows for r in jobs.apply_deliveries(spark, folder).collect()}
    assert len(got) == 30
    stored = {t: read_table(spark, folder, t).count() for t in BRONZE_TABLES}
    for n, lines in enumerate(jobs.DELIVERIES, 1):
        parsed = parse_lines(read_table(spark, folder, lines))
        for t in ("crm_cust_info", "crm_sales_details"):
            stored[t] += accepted_rows(parsed, t).count()
            assert got[n, "bronze", t] == stored[t]
    assert got == {(r.delivery, r.layer, r.table_name): r.rows for r in jobs.apply_deliveries(spark, folder).collect()}


def test_a_withdrawn_delivery_leaves_no_trace(spark, fresh_warehouse):
    folder = data_dir("sf0.001")
    got = {(r.layer, r.table_name): tuple(r)[2:] for r in jobs.withdraw_delivery(spark, folder).collect()}
    assert len(got) == 15
    parsed = [parse_lines(read_table(spark, folder, t)) for t in jobs.DELIVERIES]
    wanted = {}
    for t in BRONZE_TABLES:
        stored, (first, second) = read_table(spark, folder, t), [accepted_rows(p, t) for p in parsed]
        both, wanted[t] = pipeline.merged_rows(t, pipeline.merged_rows(t, stored, first), second), pipeline.merged_rows(t, stored, second)
        old, new = Counter(both.collect()), Counter(wanted[t].collect())
        assert got["bronze", t] == (old.total(), new.total(), (old - new).total(), (new - old).total())
        before, after, removed, restored = got["silver", t]
        assert before - removed + restored == after
    assert any(x[3] for x in got.values() if x[3] is not None)
    # What is stored now is what the second delivery alone would have left.
    store = SnapshotStore(spark, jobs.warehouse_dir(spark, folder))
    for t, df in jobs.Warehouse(spark, folder, bronze=wanted).silver.items():
        columns = [c for c in df.columns if c != "dwh_create_date"]
        assert Counter(df.select(columns).collect()) == Counter(store.read("silver", t).select(columns).collect())
    kept = {(r.file_name, r.line_no) for r in parsed[1].where("reason IS NOT NULL").collect()}
    assert {(r.file_name, r.line_no) for r in store.read("bronze", pipeline.REJECTS).collect()} == kept
    commits = store.commits().count()
    assert got == {(r.layer, r.table_name): tuple(r)[2:] for r in jobs.withdraw_delivery(spark, folder).collect()}
    assert store.commits().count() == commits


def test_keys_stay_with_their_records(spark, fresh_warehouse):
    folder = data_dir("sf0.001")
    got = jobs.stable_star_keys(spark, folder).collect()
    store, wh = SnapshotStore(spark, jobs.warehouse_dir(spark, folder)), jobs.Warehouse(spark, folder)
    run = wh.run_id("deliveries", [*BRONZE_TABLES, *jobs.DELIVERIES])
    stars = [wh.star, *[{t: store.open("gold", t, store.committed_path("gold", t, f"{run}-{n}")) for t in wh.star} for n in (1, 2)]]
    identity = {"dim_customers": ("customer_key", lambda r: (r.customer_id,)),
                "dim_products": ("product_key", lambda r: tuple(None if x is None else x.rstrip(" ").upper() for x in (r.category_id, r.product_number)))}
    moved = {}
    for table, (key, known_by) in identity.items():
        given = {}
        for n, star in enumerate(stars):
            seen = Counter()
            for r in sorted(star[table].collect(), key=lambda r: r[key]):
                seen[known_by(r)] += 1
                record = (known_by(r), seen[known_by(r)])
                moved[n, table, r[key]] = given.setdefault(record, r[key] if n == 0 else max(given.values()) + 1)
    assert Counter((r.delivery, r.table_name, r.surrogate_key) for r in got) == Counter((n, t, k) for (n, t, _), k in moved.items())
    assert any(key != k for (_, _, key), k in moved.items())
    assert sorted(map(str, got)) == sorted(map(str, jobs.stable_star_keys(spark, folder).collect()))

    def lines(fact, n=None):
        return Counter((r.order_number, *(r[k] if n is None else moved.get((n, t, r[k])) for t, (k, _) in identity.items())) for r in fact.collect())

    assert lines(store.read("gold", "fact_sales")) == lines(stars[2]["fact_sales"], 2)
    assert {r.customer_key for r in store.read("gold", "dim_customers").collect()} == {k for (n, t, _), k in moved.items() if (n, t) == (2, "dim_customers")}


def test_a_failed_fact_leaves_the_old_star(spark, fresh_warehouse):
    folder = data_dir("sf0.001")
    jobs.build_gold(spark, folder)
    store = SnapshotStore(spark, fresh_warehouse)
    before = store.current_path("gold", "dim_customers")
    tables = {t: store.open("silver", t, store.write(df, "silver", t, "x")) for t, df in jobs.Warehouse(spark, folder).silver.items()}
    broken = F.assert_true(F.col("sls_quantity") > 1000).cast("string")
    tables["crm_sales_details"] = tables["crm_sales_details"].withColumn("sls_ord_num", F.coalesce(broken, "sls_ord_num"))
    with pytest.raises(LoadError, match="fact_sales"):
        pipeline.write_gold(tables, store, "broken")
    assert store.current_path("gold", "dim_customers") == before


def test_csv_files_are_read_by_position(spark, fresh_warehouse, tmp_path):
    (tmp_path / "source_erp").mkdir()
    (tmp_path / "source_erp/loc_A101.csv").write_bytes(b"Cid,Country\r\nCU1,DE\r\nCU2,FR\r\r\ncid,cntry\n\nCU3\n")
    store = SnapshotStore(spark, fresh_warehouse)

    def load(run, limit):
        return {r.table_name: tuple(r)[1:] for r in pipeline.load_csv_files(spark, str(tmp_path), store, run, limit).collect()}

    report = load("run", 1.0)
    assert report["erp_loc_a101"] == (1, 3, 2, "loaded") and report["crm_cust_info"] == (0, 0, 0, "loaded")
    rows = {("CU1", "DE"), ("CU2", "FR\r"), ("cid", "cntry")}
    assert {tuple(r) for r in store.read("bronze", "erp_loc_a101").collect()} == rows
    assert {r.line_no for r in store.read("bronze", pipeline.REJECTS).collect()} == {5, 6}
    assert store.read("bronze", "crm_cust_info").count() == 0


def test_a_table_with_too_many_bad_lines_keeps_its_contents(spark, fresh_warehouse, tmp_path):
    store = SnapshotStore(spark, fresh_warehouse)
    for folder in ("loc_A101", "px_cat_g1v2"):
        (tmp_path / "source_erp" / folder).mkdir(parents=True)
    locations, categories = tmp_path / "source_erp/loc_A101", tmp_path / "source_erp/px_cat_g1v2"
    (locations / "a.csv").write_text("cid,cntry\n" + "CU1,DE\n" * 99 + "bad\n")
    (categories / "a.csv").write_text("id,cat,subcat,maintenance\nAA_BB,a,b,Yes\n")

    def load(run):
        return {r.table_name: tuple(r)[1:] for r in pipeline.load_csv_files(spark, str(tmp_path), store, run).collect()}

    assert load("first")["erp_loc_a101"] == (1, 99, 1, "loaded")
    (locations / "b.csv").write_text("cid,cntry\nbad\n")
    (categories / "b.csv").write_text("id,cat,subcat,maintenance\nCC_DD,a,b,Yes\n")
    second = load("second")
    assert second["erp_loc_a101"] == (2, 0, 2, "refused") and second["erp_px_cat_g1v2"] == (2, 2, 0, "loaded")
    assert store.read("bronze", "erp_loc_a101").count() == 99 and store.read("bronze", "erp_px_cat_g1v2").count() == 2
    assert store.read("bronze", pipeline.REJECTS).count() == 2


def test_changed_records(spark):
    def orders(*rows):
        return spark.createDataFrame(list(rows), "id string, item string, amount int")

    sources = [orders(("a", "x", 1), ("a", "x", 1), ("b", "x", None), ("c ", "x", 1), (None, "x", 1)),
               orders(("A", "x", 1), ("b", "x", None), ("d", "x", 1), ("d", "y", 2), (None, "y", 1)),
               orders(("a ", "x", 1), ("d", "y", 2), ("d", "x", 1), ("C", "x", 2), ("b", "X", None))]
    got = {tuple(r) for r in changes.changed_records(sources, "id").collect()}
    assert got == {(1, "A", "changed"), (1, "D", "added"), (2, "C", "changed"), (2, "B", "changed")}


def test_monthly_sales_follow_the_deliveries(spark, fresh_warehouse):
    store = SnapshotStore(spark, fresh_warehouse)
    table = spark.createDataFrame([("SO0", "A", "1", d, d, d, 5, 1, 5) for d in (20240101, 20240131, 20240301)], BRONZE["crm_sales_details"])
    deliveries = {name: lines_of(spark, "sales_details", [f"SO1,A,1,{d},{d},{d},{v}" for d in days], f"{name}.csv")
                  for name, days, v in (("first", ("20240115", "0"), "7,1,7"), ("second", ("0", "20240201"), ",,"))}

    def months(names):
        got = marts.monthly_sales_mart(table, "table", {n: deliveries[n] for n in names}, store, AS_OF).collect()
        return {r.order_month and r.order_month.month: tuple(r)[1:] for r in got}

    first = {1: (3, 17, 3, 10, True), 3: (1, 5, 1, 5, False), None: (1, 7, 1, None, True)}
    second = first | {2: (1, None, None, None, True), None: (2, 7, 1, None, True)}
    assert [months(["first"]), months(["first", "second"])] == [first, second]
    commits = store.commits().count()
    assert months(["first", "second"]) == second and store.commits().count() == commits
    parts = store.current_path("marts", "monthly_sales").split(";")
    assert [spark.read.parquet(p).count() for p in parts] == [2, 2, 2]


def test_line_ends_inside_fields_are_no_numbers(spark):
    lines = lines_of(spark, "cust_info", ["12\r,CU1,a,b,S,F,2020-01-01", "12,CU1,a,b,S,F,2020-01-01\r", "12,CU1,a,b,S,F,2020-01-01\r\r"])
    assert [r.reason for r in parse_lines(lines).orderBy("line_no").collect()] == ["bad_value", None, "bad_value"]


def test_overflowing_amounts_are_reported(spark):
    raw = spark.createDataFrame([("SO1", "A", "1\n", 20240101, 20240101, 20240101, 10, 100_000, 100_000)], BRONZE["crm_sales_details"])
    from starmart.functions import sales_inconsistent
    from starmart.functions.keys import customer_id_from_text
    assert raw.where(sales_inconsistent("sls_sales", "sls_quntity", "sls_price")).count() == 1
    assert silver.silver_sales(raw, AS_OF).first().sls_sales is None
    assert raw.select(customer_id_from_text("sls_cust_id")).first()[0] is None


def test_product_lifecycle(spark):
    from starmart.plans import reports
    products = [(1, "BI-TR-A ", "one", 5, "M", dt.datetime(2020, 1, 1), None), (2, "bi-tr-a", "two", 8, "M", dt.datetime(2021, 1, 1), None),
                (2, "bi-tr-a", "two", 8, "M", dt.datetime(2021, 1, 1), None), (3, "BI-TR-B", "b", None, "M", None, None), (4, None, "c", 1, "M", None, None)]
    sales = [("A", 20200505), ("a ", 20201231), ("A", 20210101), ("A", 20191231), ("A", 0), ("B", 20200101)]
    raw = spark.createDataFrame([("SO", p, "1", d, d, d, 10, 2, 5) for p, d in sales], BRONZE["crm_sales_details"])
    got = reports.product_lifecycle(spark.createDataFrame(products, BRONZE["crm_prd_info"]), silver.silver_sales(raw, AS_OF)).collect()
    day = dt.date
    assert sorted(map(tuple, got)) == [
        ("A", 1, 1, day(2020, 1, 1), day(2020, 12, 31), 5, None, 2, 20, 4, 2),
        ("A", 2, 2, day(2021, 1, 1), None, 8, 3, 1, 10, 2, 2),
        ("B", 1, 3, None, None, 0, None, 0, 0, 0, 1)]


def test_written_tables_have_their_declared_layout(spark, fresh_warehouse):
    folder = data_dir("odd")
    got = {(r.layer, r.table_name, r.column_name): r for r in jobs.layout_check(spark, folder).collect()}
    assert len(got) == 69 and all(r.matches for r in got.values())
    names = read_table(spark, folder, "crm_prd_info").where(F.length("prd_nm") > 50).count()
    assert got["silver", "crm_prd_info", "prd_nm"].too_long == names
    assert got["gold", "fact_sales", "quantity"].too_long is None
    store = SnapshotStore(spark, fresh_warehouse)
    wrong = store.write(spark.range(1), "silver", "erp_loc_a101", "wrong")
    with pytest.raises(LoadError, match="erp_loc_a101"):
        pipeline.layout_check(store, {"silver": {"erp_loc_a101": wrong}})


def test_customer_history(spark):
    table = spark.createDataFrame([(1, "CU1", " a", "x", "S", "F", None), (2, "CU2", "b", None, "M", "M", None)], BRONZE["crm_cust_info"])
    deliveries = []
    for day, rows in ((5, ["1,CU1,a,x,S,F,", "2,CU2,new,,M,M,", "3,CU3,c,x,S,F,"]), (9, ["2,CU2,b,,M,M,", "1,CU1,a,y,S,F,"])):
        deliveries.append(lines_of(spark, "cust_info", rows).withColumn("received_at", F.lit(f"2024-01-0{day} 23:30:00+00:00").cast("timestamp")))
    got = merges.customer_history(table, deliveries, AS_OF).collect()
    fifth, eighth, ninth = (dt.date(2024, 1, n) for n in (5, 8, 9))
    assert sorted((r.cst_id, r.version, r.cst_firstname, r.cst_lastname, r.valid_from, r.valid_to) for r in got) == [
        (1, 1, "a", "x", None, eighth), (1, 2, "a", "y", ninth, None),
        (2, 1, "b", None, None, dt.date(2024, 1, 4)), (2, 2, "new", None, fifth, eighth), (2, 3, "b", None, ninth, None),
        (3, 1, "c", "x", fifth, None)]
