"""Tests for feed line validation, key normalisation and typing. All malformed lines are synthetic."""

import json
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reviewloom.ingest import conformance, documents, profile, queries
from reviewloom.ingest.keys import normalize_key
from reviewloom.ingest.lines import (
    audit_feed_lines,
    normalize_documents,
    trace_record_lineage,
)
from reviewloom.ingest.raw_zone import RawZone
from reviewloom.ingest.records import (
    UNDECLARED_COLUMN,
    apply_declared_schema,
    parse_valid_records,
)
from reviewloom.ingest.stored import stored_values
from reviewloom.plans.queries import (
    DELIVERY_DATE,
    jsonl_to_parquet_meta,
    jsonl_to_parquet_reviews,
    undeclared_field_stats,
)
from reviewloom.sources.datasets import read_feed_lines
from reviewloom.sources.deliveries import read_lines
from reviewloom.sources.feeds import META_DATA, REVIEWS
from reviewloom.sources.scratch import materialize
from reviewloom.sources.warehouse import Warehouse
from tests import brute_force as plain
from tests.builders import settings, write_data_folder, write_gzip
from tests.compare import assert_rows_equal, to_tuples

FEEDS = list(plain.FEED_TABLES)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False) | st.text(),
    lambda children: st.lists(children)
    | st.dictionaries(st.text("aA_- 1é", max_size=3), children),
    max_leaves=20,
)


def make_raw_lines_df(spark, *lines):
    rows = [("f", line) for line in lines]
    return spark.createDataFrame(rows, "file_name string, raw_line string")


def test_key_normalization_preserves_values_and_order(spark):
    cases = {
        '{"  Item-Weight (lbs) ": " 2 "}': '{"item_weight_lbs": " 2 "}',
        '{"Color":1,"color":2,"COLOR ":3}': '{"color": 1, "color__dup_1": 2, "color__dup_2": 3}',
        '{"A": {"A": 1}, "L": [[{"X": 3}]]}': '{"a": {"a": 1}, "l": [[{"x": 3}]]}',
        '{"": 1, "尺寸": 2}': '{"field": 1, "field__dup_1": 2}',
        '{"Größe": 3, "3D": 4}': '{"gr_e": 3, "3d": 4}',
        '{"a": 1, "b": 2, "a": 3}': '{"a": 3, "b": 2}',
        '{"a__dup_1": 1}': '{"a_dup_1": 1}',
        "[NaN, 5.00, 1E-5, 19.90, 42]": "[NaN, 5.0, 1e-05, 19.9, 42]",
        '"é\\/\\t"': '"\\' + 'u00e9/\\t"',
    }
    actual_df = normalize_documents(make_raw_lines_df(spark, *cases)).select("document")
    assert [document for (document,) in to_tuples(actual_df)] == list(cases.values())


@given(JSON_VALUES)
def test_key_normalization_matches_recursive_reference(value):
    decoder = json.JSONDecoder(object_hook=documents.with_stored_keys)
    line = documents.parse_line(json.dumps(value).encode(), decoder)
    assert json.dumps(line.value) == json.dumps(plain.renamed(value))


@given(st.lists(st.text("aA_dup1 ", max_size=8), unique=True))
def test_distinct_keys_get_distinct_names(keys):
    assert len(set(documents.normalize_object_keys(tuple(keys)))) == len(keys)


@given(st.binary())
def test_parser_does_not_raise_on_arbitrary_bytes(raw_line):
    line = documents.parse_line(raw_line, json.JSONDecoder())
    assert (line.kind == documents.REJECTED) == bool(line.reason)


def test_spark_key_normalization_matches_python_parser(spark):
    keys = [f"a{chr(code_point)}b" for code_point in range(0x2200)]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key string")
    normalized_df = keys_df.select(normalize_key("key"))
    assert to_tuples(normalized_df) == [
        documents.normalize_object_keys((key,)) for key in keys
    ]


def test_audit_counts_every_input_line(spark, tmp_path):
    write_gzip(
        tmp_path / "a b+%.jsonl.gz", ['{"é": 1} ', "", " ", "[1]", "{bad", b'"\xff"']
    )
    write_gzip(tmp_path / "deep.jsonl.gz", ["[" * 200_000])
    assert_rows_equal(
        audit_feed_lines(read_lines(spark, str(tmp_path))),
        [
            ("a b+%.jsonl.gz", 6, 2, 2, 1, 1, 8),
            ("deep.jsonl.gz", 1, 0, 1, 0, 0, 200_000),
        ],
    )


def test_lineage_handles_subdirectories_boms_and_split_files(spark, tmp_path):
    bom_line = "\N{ZERO WIDTH NO-BREAK SPACE}{}"
    two_records = '[{"Parent Asin": " A"}, {"parent_asin": 7}]'
    write_gzip(tmp_path / "a[1].jsonl.gz", [bom_line, "", two_records])
    write_gzip(tmp_path / "sub" / "b.jsonl.gz", ["[]", bom_line, b'"\xff"'])
    uncompressed_text = "".join(f'{{"parent_asin": "{n}"}}\n' for n in range(1, 99))
    (tmp_path / "plain.jsonl").write_text(uncompressed_text)
    (tmp_path / "_SUCCESS").touch()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lineage_df = trace_record_lineage(
            read_lines(spark, str(tmp_path), numbered=True)
        )
    assert_rows_equal(
        lineage_df,
        [
            ("a[1].jsonl.gz", 1, 0, "rejected", None),
            ("a[1].jsonl.gz", 3, 1, "record", "A"),
            ("a[1].jsonl.gz", 3, 2, "record", None),
            ("b.jsonl.gz", 1, 0, "other", None),
            ("b.jsonl.gz", 2, 0, "rejected", None),
            ("b.jsonl.gz", 3, 0, "rejected", None),
            *(("plain.jsonl", n, 1, "record", str(n)) for n in range(1, 99)),
        ],
    )
    assert ("a[1].jsonl.gz", bom_line) in read_lines(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "name", ["_b.jsonl.gz", "sub/.b.jsonl.gz", "sub/_old/b.jsonl.gz"]
)
def test_rejects_hidden_files_that_spark_would_skip(spark, tmp_path, name):
    write_gzip(tmp_path / name, ["{}"])
    with pytest.raises(ValueError, match="b.jsonl.gz"):
        read_lines(spark, str(tmp_path))


def test_raw_zone_write_overwrites_previous_delivery(spark, tmp_path):
    raw_zone = RawZone(spark, str(tmp_path / "raw"))
    with pytest.raises(FileNotFoundError):
        raw_zone.documents(REVIEWS)
    delivery_path = write_gzip(tmp_path / "in" / "x.gz", ['{"A": 1}', b'"\xff"'])
    assert raw_zone.write(REVIEWS, read_lines(spark, delivery_path)) == 1
    assert_rows_equal(
        raw_zone.rejects(REVIEWS).drop("reason"),
        [("x.gz", '"\N{REPLACEMENT CHARACTER}"')],
    )

    assert raw_zone.write(REVIEWS, make_raw_lines_df(spark, '{"B": 2}')) == 0
    assert_rows_equal(raw_zone.documents(REVIEWS), [('{"b": 2}',)])
    assert_rows_equal(raw_zone.rejects(REVIEWS), [])
    assert_rows_equal(raw_zone.summary(REVIEWS), [("valid", 1, 9)])


def test_writers_refuse_to_overwrite_input_files(spark, tmp_path):
    lines_df = read_lines(
        spark, write_gzip(tmp_path / "reviews" / "part-0.jsonl.gz", ["{}"])
    )
    with pytest.raises(FileExistsError):
        RawZone(spark, str(tmp_path)).write(REVIEWS, lines_df)
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path), "misplaced").store("reviews", spark.range(1))
    assert_rows_equal(lines_df, [("part-0.jsonl.gz", "{}")])


def test_lone_surrogate_does_not_fail_queries(spark, tmp_path):
    lone_surrogate = "\\" + "ud83d"
    line = f'{{"{lone_surrogate}": 1, "details": {{"a": "{lone_surrogate}"}}}}'
    data_dir = write_data_folder(tmp_path, product_lines=[line])
    assert_rows_equal(
        queries.flatten_product_details(spark, data_dir).select("text_value"), [("?",)]
    )
    assert ("meta_data", "?", "field", 1, 1) in to_tuples(
        queries.normalize_keys(spark, data_dir)
    )


def test_normalized_documents_match_reference(spark, data_dir):
    expected = [
        (feed, row["file_name"], json.dumps(plain.renamed(value)))
        for feed in FEEDS
        for row, value in plain.valid_lines(data_dir, feed)
    ]
    assert_rows_equal(queries.normalize_documents(spark, data_dir), expected)
    valid_counts_df = (
        queries.write_jsonl(spark, data_dir)
        .filter("status = 'valid'")
        .select("feed", "lines")
    )
    assert_rows_equal(valid_counts_df, Counter(feed for feed, _, _ in expected).items())


def test_invalid_json_is_rejected_with_reason(spark, data_dir):
    expected = [
        (feed, row["file_name"], row["raw_line"], True)
        for feed in FEEDS
        for row, value in plain.feed_lines(data_dir, feed)
        if value is plain.INVALID
    ]
    rejects_df = queries.drop_invalid_json(spark, data_dir)
    assert_rows_equal(rejects_df.withColumn("reason", col("reason") != ""), expected)


def test_key_mapping_matches_reference(spark, data_dir):
    key_counts = Counter(
        (feed, key, plain.plain_name(key))
        for feed in FEEDS
        for _, value in plain.valid_lines(data_dir, feed)
        for _, members in plain.iter_objects(value)
        for key in members
    )
    spelling_counts = Counter((feed, name) for feed, _, name in key_counts)
    expected = [
        (*key, count, spelling_counts[key[0], key[2]])
        for key, count in key_counts.items()
    ]
    assert_rows_equal(queries.normalize_keys(spark, data_dir), expected)


def test_colliding_keys_are_suffixed(spark, data_dir):
    expected = []
    for feed in FEEDS:
        for row, value in plain.valid_lines(data_dir, feed):
            for path, members in plain.iter_objects(value):
                raw_key_by_name = dict(
                    zip(plain.normalize_keys(list(members)), members)
                )
                expected += [
                    (
                        feed,
                        row["line_id"],
                        path,
                        name,
                        key,
                        raw_key_by_name[plain.plain_name(key)],
                    )
                    for name, key in raw_key_by_name.items()
                    if name != plain.plain_name(key)
                ]
    assert_rows_equal(queries.suffix_colliding_keys(spark, data_dir), expected)


def test_inferred_schema_matches_reference(spark, data_dir):
    expected = []
    for feed in FEEDS:
        records = [record for _, _, record in plain.iter_feed_records(data_dir, feed)]
        expected += [
            (feed, *field) for field in plain.field_type_counts(records, "")[1:]
        ]
    assert_rows_equal(queries.read_json_inferred(spark, data_dir), expected)


def test_detects_drift_from_declared_schema(spark, data_dir):
    drift_by_field = {
        row[:2]: row[2:] for row in to_tuples(queries.schema_drift(spark, data_dir))
    }
    for feed, record in plain.COMPLETE_RECORDS.items():
        declared_types = {
            path: type_name
            for path, type_name, _ in plain.field_type_counts([record], "")[1:]
        }
        observed_types = plain.type_counts_by_path(
            record for *_, record in plain.iter_feed_records(data_dir, feed)
        )
        for path in declared_types.keys() | observed_types.keys():
            declared_type = declared_types.get(path)
            type_counts = observed_types[path]
            valid_count = type_counts[declared_type] + (
                type_counts["bigint"] if declared_type == "double" else 0
            )
            if not 0 < valid_count == type_counts.total():
                change = (
                    "undeclared"
                    if not declared_type
                    else "retyped" if type_counts else "missing"
                )
                counts = type_counts.total(), (
                    type_counts.total() - valid_count if declared_type else 0
                )
                type_names = ", ".join(sorted(type_counts)) or None
                assert drift_by_field.pop((feed, path)) == (
                    change,
                    declared_type,
                    type_names,
                    *counts,
                )
    assert not drift_by_field


def test_schema_drift_handles_mistyped_structs_and_previously_stored_fields(spark):
    schema = StructType.fromDDL(
        "price double, details struct<color: string, size: string>"
    )
    previous_df = normalize_documents(
        make_raw_lines_df(spark, '{"details": {"heel": 7}, "badge": true}')
    )
    typical_line = '{"price": 5, "details": {"color": "red", "newkey": 1, "heel": 8}}'
    incoming_df = normalize_documents(
        make_raw_lines_df(spark, *[typical_line] * 100, '{"details": "n/a"}')
    )
    assert_rows_equal(
        profile.detect_schema_drift(
            incoming_df, schema, apply_declared_schema(previous_df, schema)
        ),
        [
            ("details", "retyped", "struct", "string, struct", 101, 1),
            ("details.newkey", "undeclared", None, "bigint", 100, 0),
            ("details.size", "missing", "string", None, 0, 0),
            ("badge", "missing", "boolean", None, 0, 0),
        ],
    )


def test_undeclared_fields_preserve_source_types(spark, data_dir):
    expected = []
    for feed, record in plain.COMPLETE_RECORDS.items():
        declared_paths = {path for path, *_ in plain.field_type_counts([record], "")}
        fields = plain.field_type_counts(
            [r for *_, r in plain.iter_feed_records(data_dir, feed)], ""
        )
        typed_fields = (
            field for field in fields if field[1] in ("bigint", "double", "boolean")
        )
        expected += [
            (feed, *field) for field in typed_fields if field[0] not in declared_paths
        ]
    assert_rows_equal(
        [row[:4] for row in to_tuples(undeclared_field_stats(spark, data_dir))],
        expected,
    )


def test_computes_numeric_stats_for_undeclared_fields(spark, tmp_path):
    lines = [
        '{"details": {"Rank": {"shoes": 12}, "size": {"us": 9.0}, "vegan": true}}',
        '{"details": {"rank": {"shoes": 4}, "vegan": false}, "mixed": "no", "cm": [1, 2.5, NaN]}',
        '{"images": [{"thumb": "t"}, {"width": 30000000000000000000}], "mixed": {"n": 1}}',
    ]
    stats_df = undeclared_field_stats(
        spark, write_data_folder(tmp_path, product_lines=lines)
    )
    assert_rows_equal(
        stats_df.drop("feed"),
        [
            ("details.rank.shoes", "bigint", 2, 4.0, 12.0, 8.0, None),
            ("details.size.us", "double", 1, 9.0, 9.0, 9.0, None),
            ("details.vegan", "boolean", 2, None, None, None, 1),
            ("cm[]", "double", 3, 1.0, 2.5, 1.75, None),
            ("images[].width", "bigint", 1, 3e19, 3e19, 3e19, None),
        ],
    )


def product_statistics(spark, *lines):
    schema = META_DATA.record_schema()
    documents_df = make_raw_lines_df(spark, *lines).select(
        col("raw_line").alias("document")
    )
    return profile.profile_undeclared_fields(
        materialize(apply_declared_schema(documents_df, schema)), schema
    )


def test_profiling_flattens_only_undeclared_data(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        profile,
        "stored_values",
        lambda df: captured_dfs.append(df) or stored_values(df),
    )
    lines = [
        *['{"title": "t", "rank": 3}'] * 2,
        '{"title": "t"}',
        '{"title": null}',
        "42",
        "{}",
    ]
    assert_rows_equal(
        product_statistics(spark, *lines), [("rank", "bigint", 2, 3.0, 3.0, 3.0, None)]
    )
    assert [(df.columns, df.count()) for df in captured_dfs] == [
        ([UNDECLARED_COLUMN], 2)
    ]
    assert_rows_equal(product_statistics(spark, *lines[2:]), [])


UNDECLARED_PATHS = {
    "title.n",
    "price[]",
    "features.n",
    "categories[].n",
    "images[].thumb.n",
}


@pytest.mark.parametrize(
    "other, hidden",
    [
        (
            '{"title": null, "categories": [null], "images": [{"variant": "v"}, null]}',
            set(),
        ),
        ('{"price": 5, "features": [], "categories": []}', {"price[]", "features.n"}),
        ('{"title": "{}", "categories": [null, ""]}', {"title.n", "categories[].n"}),
        ('{"price": null, "images": [{}, {"thumb": "t"}]}', {"images[].thumb.n"}),
        ('{"price": "5", "title": [1]}', {"price[]", "title.n"}),
    ],
)
def test_profiling_omits_mistyped_nested_paths_when_declared_type_is_present(
    spark, other, hidden
):
    nested = {"n": 1}
    mistyped_record = dict(
        title=nested, price=[1], features=nested, categories=[nested]
    )
    lines = [json.dumps(mistyped_record | {"images": [{"thumb": nested}]})] * 2
    stats_df = product_statistics(spark, *lines, other).select("path", "value_count")
    assert_rows_equal(stats_df, [(path, 2) for path in UNDECLARED_PATHS - hidden])


def test_profiling_includes_undeclared_columns_and_struct_fields(spark):
    declared_schema = StructType.fromDDL("price double, details struct<color: string>")
    table_schema = (
        "price double, details struct<color: string, heel: bigint>, weight double"
    )
    df = spark.createDataFrame(
        [(5.0, ("red", 7), None), (None, None, float("nan"))], table_schema
    )
    stats_df = profile.profile_undeclared_fields(df, declared_schema)
    expected = [("details.heel", 1, 7.0), ("weight", 1, None)]
    assert_rows_equal(stats_df.select("path", "value_count", "max_value"), expected)
    assert_rows_equal(
        profile.profile_undeclared_fields(df.select("price"), declared_schema), []
    )


def test_declared_field_validation_matches_reference(spark, data_dir):
    str_types = (str,)
    numeric_types = (int, float)
    int_types = (int,)
    declared_types = {
        "reviews": dict(
            parent_asin=str_types,
            text=str_types,
            rating=numeric_types,
            helpful_vote=int_types,
        ),
        "meta_data": dict(parent_asin=str_types, title=str_types, store=str_types)
        | dict(
            price=numeric_types, average_rating=numeric_types, rating_number=int_types
        ),
    }
    expected = []
    for feed, fields in declared_types.items():
        status_counts, quarantined_count = Counter(), 0
        for _, _, record in plain.iter_feed_records(data_dir, feed):
            non_null = {
                name: record[name] for name in fields if record.get(name) is not None
            }
            mistyped = [
                name
                for name, value in non_null.items()
                if type(value) not in fields[name]
            ]
            quarantined_count += bool(mistyped)
            status_counts.update(
                (n, (n in record) + (n in non_null) + (n in mistyped)) for n in fields
            )
        expected += [
            (
                feed,
                n,
                *(status_counts[n, status] for status in range(4)),
                quarantined_count,
            )
            for n in fields
        ]
    assert_rows_equal(queries.read_json_declared(spark, data_dir), expected)


def test_validated_records_are_partitioned_by_status(spark, tmp_path):
    json_docs = [
        '[{"n": 1, "x": 2}, {"n": "1"}]',
        f'{{"n": {2**63}}}',
        '{"x": null}',
        "[3]",
    ]
    validated_df = conformance.validate_records(
        spark.createDataFrame([(doc,) for doc in json_docs], "document string"),
        StructType.fromDDL("n bigint, x double"),
    )
    conformance.write_validated_records(validated_df, f"{tmp_path}/out")
    conforming_df = spark.read.parquet(f"{tmp_path}/out/status=conforming")
    assert_rows_equal(conforming_df.select("n", "x"), [(1, 2.0), (None, None)])
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/status=quarantined").select(
        "record"
    )
    assert {json.loads(record)["n"] for (record,) in to_tuples(quarantined_df)} == {
        "1",
        2**63,
    }


def test_flattened_product_details_match_reference(spark, data_dir):
    expected = [
        (
            row["line_id"],
            record_number,
            path,
            plain.trim_to_none(record.get("parent_asin")),
            value if type(value) is str else None,
            float(value) if type(value) in (int, float) else None,
            value if type(value) is bool else None,
        )
        for row, record_number, record in plain.iter_feed_records(data_dir, "meta_data")
        if isinstance(record.get("details"), dict)
        for path, value in plain.iter_scalars(record["details"])
    ]
    assert_rows_equal(queries.flatten_product_details(spark, data_dir), expected)


def test_review_snapshot_matches_reference(spark, data_dir):
    expected = [
        (DELIVERY_DATE, *row.values())[:-1] for row in plain.typed_reviews(data_dir)
    ]
    assert_rows_equal(jsonl_to_parquet_reviews(spark, data_dir), expected)


def test_product_snapshot_matches_reference(spark, data_dir):
    expected = [
        (DELIVERY_DATE, *row.values()) for row in plain.typed_products(data_dir)
    ]
    assert_rows_equal(jsonl_to_parquet_meta(spark, data_dir), expected)


def test_records_parsed_from_raw_lines_match_stored_types(spark, odd_dir):
    scalar_schema = REVIEWS.record_schema()[:-1]
    actual_df = parse_valid_records(
        read_feed_lines(spark, odd_dir, REVIEWS), scalar_schema
    )
    assert_rows_equal(
        actual_df,
        [[row[n] for n in actual_df.columns] for row in plain.typed_reviews(odd_dir)],
    )
