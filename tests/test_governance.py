"""Tests for masking, inventories, lifecycle and retention. All card numbers and personal data here are synthetic."""

import json
import os
from datetime import UTC, datetime, timedelta

import pytest

from lakewright.plans.governance import objects, privacy, synthetic
from lakewright.sources.commits import read_committed_table
from tests.support import (
    assert_rows,
    physical_plan,
    read_records,
    make_object_records,
    write_tables,
)


def test_masking_redacts_card_number_and_preserves_other_fields(spark, tmp_path):
    extra_fields = {
        "terminal": {"lane": None, "notes": ["é", 1.5, True]},
        "amount": 12.25,
    }
    transactions = [
        {"transaction_id": 1, "credit_card_number": "0000-7777-7777-1234"}
        | extra_fields,
        {"credit_card_number": "12"},
        {"credit_card_number": None, "currency": None},
        {"credit_card_number": 77777777774321},
        {},
    ]
    invalid = {
        "cut.json": '[{"credit_card_number": "000077777777',
        "trailing.json": '[] {"credit_card_number": "000077777777"}',
        "nested.json": '[[{"credit_card_number": "000077777777"}]]',
        "text.json": '"000077777777"',
        "absent.json": None,
        "deep.json": '{"credit_card_number": "000077777777", "a":'
        + "[" * 200_000
        + "]" * 200_000
        + "}",
    }
    valid = {
        "many.json": json.dumps(transactions),
        "lone.json": json.dumps(transactions[1]),
        "none.json": "[]",
    }
    source = write_tables(
        tmp_path / "raw", bucket_objects=make_object_records("cards", valid | invalid)
    )
    output = tmp_path / "masked"
    masked_df = privacy.card_masking(spark, source, output=str(output))

    assert_rows(
        masked_df.select(
            "object_name", "position", "cc_last_four_digits", "field_count"
        ),
        [
            ("lone.json", 0, "12", 1),
            ("many.json", 0, "1234", 4),
            ("many.json", 1, "12", 1),
            ("many.json", 2, None, 2),
            ("many.json", 3, "4321", 1),
            ("many.json", 4, None, 0),
        ],
    )
    written = {
        path.name: path.read_text(encoding="utf-8")
        for path in (output / "objects").iterdir()
    }
    assert set(written) == set(valid)
    assert (
        json.loads(written["many.json"])[0]
        == {"transaction_id": 1, "cc_last_four_digits": "1234"} | extra_fields
    )
    manifest = read_committed_table(spark, f"{output}/manifest").collect()
    assert {row.object_name for row in manifest if row.withheld} == set(invalid)
    assert {row.object_name: row.reason for row in manifest if row.reason} == {
        "cut.json": "invalid JSON",
        "trailing.json": "invalid JSON",
        "nested.json": "not made of objects",
        "text.json": "not made of objects",
        "absent.json": "no text",
        "deep.json": "nested too deeply",
    }
    assert "7777" not in str(written) + str(manifest)


def test_masking_preserves_other_values_verbatim_regardless_of_size(spark, tmp_path):
    note = "\\u00e9 }{ " + "x" * 21_000_000
    other_fields = f'"id":{"1234567890" * 4}12,"far" : 1e400,"amount":1.50,"note":"{note}","id":[{{}}]'
    cards = '"credit_card_number":"77771111","cc_last_four_digits":"stale","credit\\u005fcard_number":"77772222"'
    source = write_tables(
        tmp_path,
        bucket_objects=make_object_records(
            "cards", {"a.json": f"[{{{cards}, {other_fields}}}]"}
        ),
    )
    masked_df = privacy.card_masking(spark, source, output=str(tmp_path))
    assert_rows(masked_df.select("amount", "cc_last_four_digits"), [(1.5, "1111")])
    masked_fields = '"cc_last_four_digits":"1111","cc_last_four_digits":"2222"'
    assert (
        tmp_path / "objects" / "a.json"
    ).read_text() == f"[{{{masked_fields},{other_fields}}}]"


def test_filesystem_bucket_audit_evaluates_policies_and_is_idempotent(spark, tmp_path):
    ages = {
        "frames/_a b/É:1.png": 1,
        "frames/.hidden": 0,
        "docs/empty": 15,
        "docs/deep/er/old%20.txt": 90,
    }
    ages["docs/docs-inventory.json.parts/own"] = 2
    (tmp_path / "unused").mkdir()
    for name, days in ages.items():
        (path := tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(bytes(days % 15))
        os.utime(
            path,
            ((objects.AS_OF - timedelta(days)).replace(tzinfo=UTC).timestamp(),) * 2,
        )
    actions = ["expire", "keep", "keep", "transition", "keep"]
    expected = [
        (
            *name.split("/", 1),
            days % 15,
            objects.AS_OF - timedelta(days),
            days,
            action,
            days > 15,
        )
        for (name, days), action in zip(ages.items(), actions)
    ]
    source = f"objects:{tmp_path}/"
    assert_rows(
        objects.lifecycle_plan(spark, source).select("age_days", "action"),
        zip(ages.values(), actions),
    )
    assert (
        objects.retention_status(spark, source, buckets=["docs"])
        .filter("deletable")
        .count()
        == 1
    )
    (tmp_path / "docs" / "docs-inventory.json").write_text("stale")
    for _ in range(2):
        assert_rows(objects.audit_buckets(spark, str(tmp_path)), expected)
    expected_inventory = [(*row[:3], None) for row in expected]
    fields = "bucket", "object_name", "size_bytes", "storage_class"
    assert_rows(
        objects.object_inventory(spark, source).select(*fields), expected_inventory
    )
    entries = json.loads((tmp_path / "docs" / "docs-inventory.json").read_text())
    assert_rows(
        [[entry[name] for name in fields] for entry in entries], expected_inventory[2:]
    )
    assert json.loads((tmp_path / "unused" / "unused-inventory.json").read_text()) == []
    assert sum(path.is_file() for path in tmp_path.rglob("*")) == len(ages) + 3


def test_pii_scrub_rerun_overwrites_output(spark, tiny, tmp_path):
    first_run_rows = privacy.shopper_pii_scrub(
        spark, tiny, output=str(tmp_path)
    ).collect()
    privacy.shopper_pii_scrub(spark, tiny, output=str(tmp_path))
    assert_rows(read_committed_table(spark, str(tmp_path)), first_run_rows)
    with pytest.raises(ValueError, match="no columns"):
        privacy.shopper_pii_scrub(spark, tiny, replacements={"e_mail": "x"})


def test_synthetic_shoppers_are_deterministic_and_use_fake_identifiers(spark, small):
    people = synthetic.synthetic_shoppers(spark, small).collect()
    keys = sorted(shopper["customer_sk"] for shopper in read_records(small, "shoppers"))
    assert sorted(person.customer_sk for person in people) == keys
    assert all(
        person.ssn.startswith("000-") and person.email.endswith("@example.com")
        for person in people
    )
    assert {person.employment.department for person in people} == set(
        synthetic.DEPARTMENTS
    )
    assert_rows(synthetic.synthetic_shoppers(spark, small), people)
    assert synthetic.synthetic_shoppers(spark, small, seed=1).collect() != people


def test_synthetic_shoppers_match_source_distributions_and_suppress_rare_values(
    spark, tmp_path
):
    profiles = (
        [("Ann Oak", "Elmton")] * 800
        + [("Bob Ash", "Firby")] * 200
        + [("Zed Rare", "Lonely")] * 4
    )
    shoppers = [
        {"customer_sk": key, "full_name": name, "home_city": city}
        for key, (name, city) in enumerate(profiles)
    ]
    people = synthetic.synthetic_shoppers(
        spark, write_tables(tmp_path, shoppers=shoppers)
    ).collect()
    assert sorted(person.customer_sk for person in people) == list(range(len(profiles)))
    assert {person.full_name for person in people} == {
        "Ann Oak",
        "Ann Ash",
        "Bob Oak",
        "Bob Ash",
    }
    assert {person.address.partition(", ")[2] for person in people} == {
        "Elmton",
        "Firby",
    }
    for group in (people, [person for person in people if person.customer_sk >= 800]):
        assert sum(person.full_name.startswith("Ann") for person in group) / len(
            group
        ) == pytest.approx(0.8, abs=0.08)


def test_inventory_excludes_only_its_own_file(spark, tmp_path):
    mtime = datetime(2024, 1, 2, 3, 4, 5, 678901)
    files = dict.fromkeys(["a-inventory.json", "007-inventory.json"], "")
    listing = make_object_records(
        "a", files, etag="", last_modified=mtime
    ) + make_object_records("007", files)
    source = write_tables(tmp_path / "raw", bucket_objects=listing)
    output = str(tmp_path / "inventories")
    inventory_df = objects.object_inventory(spark, source, output=output)
    expected = [
        ("a", "007-inventory.json", "", mtime),
        ("007", "a-inventory.json", None, None),
    ]
    assert_rows(
        inventory_df.select("bucket", "object_name", "etag", "last_modified"), expected
    )
    names_only_df = objects.object_inventory(
        spark, source, output=output, names_only=True
    )
    assert_rows(
        names_only_df, [("a", "007-inventory.json"), ("007", "a-inventory.json")]
    )


def test_lifecycle_rules(spark, tmp_path):
    def make_record(name, age, **overrides):
        return make_object_records(
            "b", {name: ""}, last_modified=age and objects.AS_OF - age, **overrides
        )[0]

    listing = [
        make_record("tmp/due", timedelta(30)),
        make_record("tmp/almost", timedelta(30, microseconds=-1)),
        make_record("TMP/old", timedelta(400)),
        make_record("cold", timedelta(20), storage_class="COLD"),
        make_record("tmp/", timedelta(400), is_dir=True),
        make_record("future", timedelta(hours=-1)),
        make_record("undated", None),
    ]
    rules = [
        objects.LifecycleRule(10, storage_class="COLD"),
        objects.LifecycleRule(365, storage_class="ARCHIVE"),
        objects.LifecycleRule(30, "b", "tmp/"),
        objects.LifecycleRule(0, "other"),
    ]
    source = write_tables(tmp_path, bucket_objects=listing)
    lifecycle_df = objects.lifecycle_plan(spark, source, rules=rules)
    expected = [
        ("tmp/due", 30, "expire", None),
        ("tmp/almost", 29, "transition", "COLD"),
        ("TMP/old", 400, "transition", "ARCHIVE"),
        ("cold", 20, "keep", None),
        ("tmp/", 400, "keep", None),
        ("future", -1, "keep", None),
        ("undated", None, "keep", None),
    ]
    assert_rows(lifecycle_df.drop("bucket", "size_bytes"), expected)
    assert "content" not in physical_plan(
        lifecycle_df
    ) and "Exchange" not in physical_plan(lifecycle_df)
    assert (
        objects.lifecycle_plan(spark, source, rules=[])
        .filter("action <> 'keep'")
        .isEmpty()
    )


def test_retention(spark, tmp_path):
    now = datetime(2030, 6, 1)
    recent = {"last_modified": now - timedelta(3)}
    listing = [
        *make_object_records("short", {"on the day": ""}, **recent),
        *make_object_records("plain", {"past": ""}, **recent),
        *make_object_records(
            "short", {"own date": ""}, retain_until=now - timedelta(1), **recent
        ),
        *make_object_records("plain", {"held": ""}, legal_hold=True),
        *make_object_records("plain", {"undated": ""}),
    ]
    source = write_tables(tmp_path, bucket_objects=listing)
    status_df = objects.retention_status(
        spark, source, as_of=now, default_days=2, days_by_bucket={"short": 3}
    )
    retained_df = status_df.filter("NOT deletable").select("object_name", "status")
    assert_rows(retained_df, [("on the day", "retained"), ("held", "legal_hold")])
