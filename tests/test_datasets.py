"""Tests for training dataset jobs. The model completions and corrupt files built here are synthetic."""

import json
import math
import re
import tarfile
import unicodedata
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from lakewright.plans.datasets import (
    completions,
    experiments,
    exports,
    images,
    panel,
    reviews,
    splits,
)
from lakewright.sources.commits import CommitLog, read_committed_table
from lakewright.sources.images import ImageFormat
from lakewright.streaming.uploads import describe_pictures
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_objects_df,
    read_records,
    make_object_records,
    write_tables,
)


def test_image_tensors_match_reference_decoder(spark, tables, tmp_path):
    gradient_png = brute_force.png(
        [[(9 * x + y) % 256 for x in range(28)] for y in range(28)]
    )
    edge_cases = dict.fromkeys(
        ["test/012/a.b.png", "train/٣/x.png", "train/1/deep/x.png"], gradient_png
    )
    edge_cases["train/1/tiny.png"] = brute_force.png([[1]])
    records = read_records(
        tables, "bucket_objects", bucket="digits"
    ) + make_object_records("digits", edge_cases)
    expected, undecodable = [], []
    for record in records:
        if name_match := re.fullmatch(
            r"(train|test)/([0-9]+)/[^/]+\.png", record["object_name"]
        ):
            pixels = np.array(brute_force.decode_png_pixels(record["content"]))
            if pixels.shape == (28, 28):
                expected.append(
                    (
                        name_match[0],
                        name_match[1],
                        int(name_match[2]),
                        ((pixels.ravel() / 255 - 0.5) / 0.5).tolist(),
                    )
                )
            else:
                undecodable.append((name_match[0],))
    source = write_tables(tmp_path, bucket_objects=records)
    output = str(tmp_path / "tensors")
    assert_rows(images.image_tensors(spark, source, output=output), expected, 1e-7)
    assert_rows(
        read_committed_table(spark, output).filter("quarantined").select("object_name"),
        undecodable,
    )


def test_shards_are_valid_tars_and_replaced_on_rerun(spark, tmp_path):
    contents = {
        f"train/{index % 3}/{index:02d}é.png": bytes(index) for index in range(25)
    } | {"test/1/x.png": None}
    source = write_tables(
        tmp_path, bucket_objects=make_object_records("digits", contents)
    )
    output = str(tmp_path / "out")
    images.image_tar_shards(spark, source, output=output, shard_size=4)
    samples_df = images.image_tar_shards(spark, source, output=output)
    assert_rows(
        samples_df.select("shard_no", "position", "size_bytes"),
        [(n // 10, n % 10, n) for n in range(25)],
    )
    shards = sorted(Path(CommitLog(spark, output).get().folder, "train").iterdir())
    assert len(shards) == 3
    with tarfile.open(shards[2]) as last_shard:
        assert last_shard.getnames() == [
            name.removeprefix("train/") for name in list(contents)[20:25]
        ]
    shards[0].write_bytes(shards[0].read_bytes()[:2000])
    with pytest.raises(Exception, match="train/00000000.tar"):
        images.read_shards(spark, output).collect()


def test_worker_batch_shuffle_is_seeded_permutation(spark, tables, tmp_path):
    records = read_records(tables, "bucket_objects", bucket="digits")
    names = sorted(
        record["object_name"]
        for record in records
        if re.fullmatch(r"train/.*\.png", record["object_name"])
    )
    assignments = sorted(images.shuffled_worker_batches(spark, tables).collect())
    samples_per_worker = math.ceil(len(names) / 2)
    assert [row.object_name for row in assignments] == names
    assert_rows(
        [row[1:] for row in assignments],
        [
            (n, n // samples_per_worker, n % samples_per_worker // 32)
            for n in range(len(names))
        ],
    )
    assert (
        abs(np.corrcoef(range(len(names)), [row.position for row in assignments])[0, 1])
        < 0.25
    )
    assert_rows(
        images.shuffled_worker_batches(
            spark, write_tables(tmp_path, bucket_objects=records[::-1])
        ),
        assignments,
    )
    assert (
        sorted(images.shuffled_worker_batches(spark, tables, seed=5).collect())
        != assignments
    )


def test_train_test_split_has_exact_ratio_and_even_distribution(spark, tables):
    rows = sorted(splits.train_test_split(spark, tables).collect())
    assert [row.o_orderkey for row in rows] == sorted(
        order["o_orderkey"] for order in read_records(tables, "orders")
    )
    is_train = np.array([row.split == "train" for row in rows])
    assert is_train.sum() == round(0.8 * len(rows))
    assert all(0.77 < half.mean() < 0.83 for half in np.array_split(is_train, 2))


def test_image_and_annotation_are_assigned_to_same_split(spark, tmp_path):
    stems = [f"s{index}.v2" for index in range(11)]
    contents = {f"images/{stem}.png": stem for stem in stems} | {
        f"annotations/{stem}.txt": "" for stem in stems
    }
    contents |= {
        "images/alone.png": "",
        "annotations/ALONE.txt": "",
        "annotations/alone.bak": "",
    }
    splits.split_annotated_images(
        create_objects_df(spark, contents), str(tmp_path), seed=1
    )
    pairs = splits.split_annotated_images(
        create_objects_df(spark, contents), str(tmp_path), seed=42
    ).collect()
    assert sorted(pair.stem for pair in pairs) == sorted(stems)
    assert Counter(pair.split for pair in pairs) == {"train": 8, "val": 1, "test": 2}
    folder = Path(CommitLog(spark, str(tmp_path)).get().folder)
    assert (
        len(list(folder.glob("images/*/*")))
        == len(list(folder.glob("annotations/*/*")))
        == len(stems)
    )
    for stem, _, _, split in pairs:
        assert (folder / "images" / split / f"{stem}.png").read_text() == stem
        assert (folder / "annotations" / split / f"{stem}.txt").exists()
    assert_rows(
        spark.read.parquet(f"{folder}/unpaired").select("stem"),
        [("alone",), ("ALONE",)],
    )


def test_annotation_split_finds_all_pairs_in_sample_scenes(spark, tables):
    names = {
        record["object_name"]
        for record in read_records(tables, "bucket_objects", bucket="scenes")
    }
    pairs = [
        (name, f"annotations/{name[7:-4]}.txt")
        for name in names
        if name.startswith("images/")
    ]
    result_df = splits.paired_annotation_split(spark, tables).select(
        "image_name", "annotation_name"
    )
    assert_rows(result_df, [pair for pair in pairs if pair[1] in names])


@pytest.fixture
def review_source(tmp_path):
    def to_jsonl(*texts):
        return "\n".join(json.dumps({"text": text}) for text in texts)

    train_jsonl = to_jsonl("b A\xa0c c c a", " ", None) + '\n{"text": "cut'
    contents = {"train/a.jsonl": train_jsonl, "test/b.json": to_jsonl("ab c")}
    return write_tables(
        tmp_path, bucket_objects=make_object_records("reviews", contents)
    )


def test_vocabulary_counts_words_before_truncation(spark, review_source):
    expected = [
        ("train/a.jsonl", 1, "train", 3, [4, 3, 2], [1, 1, 1]),
        ("train/a.jsonl", 2, "train", 0, [0, 0, 0], [0, 0, 0]),
        ("test/b.json", 1, "test", 2, [1, 2], [1, 1]),
    ]
    assert_rows(reviews.tokenize_padded(spark, review_source, max_length=3), expected)


def test_tokenize_padded_accepts_pretrained_tokenizer(spark, review_source, tmp_path):
    pretrained_tokenizer = Tokenizer(
        models.WordPiece({"?": 1, "a": 5, "##b": 6, "c": 7}, unk_token="?")
    )
    pretrained_tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    pretrained_tokenizer.save(str(tmp_path / "tokenizer.json"))
    tokenizer = reviews.load_tokenizer(spark, str(tmp_path / "tokenizer.json"))
    result_df = reviews.tokenize_padded(
        spark, review_source, tokenizer=tokenizer, max_length=4
    )
    assert_rows(
        result_df.select("input_ids"), [([1, 1, 7, 7],), ([0, 0, 0, 0],), ([5, 6, 7],)]
    )


def test_builds_panel_features_and_auxiliary_tables(spark, tmp_path):
    lines = [
        "h",
        "10,TX,2021-12-01,1",
        "9,,2022-01-01,n/a",
        "9,AL,2022-02-01,3",
        "x,AL,2022-01-01,1",
        "short",
    ]
    census_files = {
        "2021/a.csv": "h\n0US00009,10,1,30,9,4\n0US10,1,1,1,1,1\n0US10,1,1,1,1,1",
        "2020/a.csv": "h\n0US9,0,1,0,1,1",
    }
    features_df = panel.build_panel_features(
        create_objects_df(spark, {"a.csv": "\n".join(lines)}),
        create_objects_df(spark, census_files),
        str(tmp_path),
    )
    expected = [
        (10, date(2021, 12, 1), 1.0, 1, 1, 0.0, None, None, "train"),
        (9, date(2022, 1, 1), None, 0, None, 0.5, 0.25, 0.1, "validation"),
        (9, date(2022, 2, 1), 3.0, 0, 0, 1.0, 0.25, 0.1, "test"),
    ]
    assert_rows(features_df, expected)
    assert_rows(
        read_committed_table(spark, f"{tmp_path}/state_code"), [("AL", 0), ("TX", 1)]
    )
    assert_rows(
        read_committed_table(spark, f"{tmp_path}/repeated_census"),
        [(10, 2021, 2), (10, 2022, 2)],
    )
    quarantined_df = read_committed_table(spark, f"{tmp_path}/quarantine").select(
        "line_no", "reason"
    )
    assert_rows(quarantined_df, [(5, "no county or date"), (6, "expected 4 fields")])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [reviews.tokenize_padded, panel.county_panel_features, images.image_tar_shards],
)
def test_large_input_code_paths_match_reference_sql(spark, small, job):
    assert assert_matches_sql(spark, job, small) > 0


def test_completion_answer_and_format_rewards(spark, tmp_path):
    strict_completion = "<reasoning>\nr\n</reasoning>\n<answer>\n7\n</answer>\n"
    cases = {
        strict_completion: ("7", 2.0, 0.5, 0.5, 0.0, "0.5"),
        strict_completion + "𝒵𝒵": ("7", 2.0, 0.5, 0.0, 0.0, "0.496"),
        strict_completion[:-1]: ("7", 2.0, 0.5, 0.0, 0.0, "0.454"),
        "<reasoning>r\r</reasoning>\xa0<answer>-7</answer>": (
            "-7",
            0.0,
            0.0,
            0.0,
            0.5,
            "0",
        ),
        "<answer>7<answer>\xa0٧ ": ("٧", 0.0, 0.5, 0.0, 0.0, "0"),
        None: ("", 0.0, 0.0, 0.0, 0.0, "0"),
    }
    rows = [
        {
            "completion_id": completion_id,
            "question_id": 1,
            "worked_answer": "so #### 7\n#### 8",
            "completion_text": completion,
        }
        for completion_id, completion in enumerate(cases)
    ]
    source = write_tables(tmp_path, model_completions=rows * 2)
    answer_rewards_df = completions.completion_answer_rewards(spark, source).drop(
        "question_id", "gold_answer"
    )
    result_df = answer_rewards_df.join(
        completions.completion_format_rewards(spark, source), "completion_id"
    )
    assert_rows(
        result_df,
        [
            (completion_id, *case[:-1], Decimal(case[-1]))
            for completion_id, case in enumerate(cases.values())
        ],
    )


def test_export_replaces_previous_output_and_registers_orc_table(
    spark, tiny, tmp_path, namespace
):
    exports.dataset_export_formats(spark, tiny, namespace=namespace)
    source = write_tables(tmp_path, documents=[{"doc_id": -9, "text": ""}])
    exported_df = exports.dataset_export_formats(spark, source, namespace=namespace)
    assert_rows(
        exported_df,
        [
            (name, -9, "validation", "", None)
            for name in ("parquet", "orc", "jsonl", "csv")
        ],
    )
    assert_rows(namespace.read("documents_orc"), [(-9, "", None, "validation")])


def test_experiment_versions_store_data_parameters_and_model_atomically(
    spark, tmp_path
):
    (tmp_path / "weights.bin").write_bytes(b"\x00\xff")
    experiment = experiments.Experiment(spark, str(tmp_path), "trial")
    train_df = spark.range(2).withColumn("split", F.lit("train"))
    experiment.save("v1.0", train_df, {"lr": 0.1}, str(tmp_path / "weights.bin"))
    experiment.save("v2", train_df.limit(1), {"lr": 0.2})
    with pytest.raises(Exception, match="missing.bin"):
        experiment.save("v3", train_df, {}, str(tmp_path / "missing.bin"))
    assert experiment.tags() == ["v1.0", "v2"]
    first_version = experiment.load("v1.0")
    assert (first_version.parameters, Path(first_version.model_file).read_bytes()) == (
        {"lr": 0.1},
        b"\x00\xff",
    )
    assert_rows(first_version.data, train_df)
    assert experiment.load("v2").model_file is None


def test_annotation_split_includes_empty_and_hidden_local_files(spark, tmp_path):
    for folder, extension in (("images", ".png"), ("annotations", ".txt")):
        (tmp_path / "scenes" / folder).mkdir(parents=True)
        for stem, body in {"a": "1", "_b": "2", "c": ""}.items():
            (tmp_path / "scenes" / folder / f"{stem}{extension}").write_text(body)
    assert_rows(
        splits.paired_annotation_split(spark, f"objects:{tmp_path}/").select("stem"),
        [("a",), ("_b",), ("c",)],
    )


def test_image_publishing_preserves_pixels(spark, tables):
    expected = []
    for record in read_records(tables, "bucket_objects", bucket="digits"):
        name_match = re.fullmatch(
            r"((train|test)/([0-9]{1,9})/[^/]*)\.png", record["object_name"]
        )
        if name_match and (
            pixel_rows := brute_force.decode_png_pixels(record["content"])
        ):
            expected.append(
                (
                    f"{name_match[1]}.pgm",
                    name_match[2],
                    int(name_match[3]),
                    len(pixel_rows[0]),
                    len(pixel_rows),
                    sum(pixel_rows, []),
                )
            )
    assert_rows(images.image_dataset_publish(spark, tables), expected)


def test_custom_image_format_supports_publishing_tensors_and_detection(spark, tmp_path):
    json_format = ImageFormat.of(
        ".json",
        lambda body: np.array(json.loads(body), np.uint8),
        lambda image: json.dumps(image.tolist()).encode(),
    )
    white_image = [[255] * 28] * 28
    contents = {
        "train/007/_a b.png": brute_force.png(white_image),
        "test/1/cut.png": brute_force.png(white_image)[:-1],
    }
    source = write_tables(
        tmp_path, bucket_objects=make_object_records("digits", contents)
    )
    output = f"{tmp_path}/out"
    for _ in range(2):
        published_df = images.image_dataset_publish(
            spark, source, output=output, publish_as=json_format
        )
    assert_rows(
        published_df, [("train/007/_a b.json", "train", 7, 28, 28, [255] * 784)]
    )
    assert CommitLog(spark, output).get().facts["objects"] == {"train": 1}

    contents = {"train/1/a.json": json.dumps(white_image), "train/1/b.json": "[["}
    source = write_tables(
        tmp_path, bucket_objects=make_object_records("digits", contents)
    )
    tensors_df = images.image_tensors(spark, source, image_format=json_format)
    assert_rows(tensors_df, [("train/1/a.json", "train", 1, [1.0] * 784)])
    detections_df = describe_pictures(
        create_objects_df(spark, contents), image_format=json_format
    )
    assert_rows(
        detections_df.drop("object_name"),
        [("ok", [(0, 0, 28, 28, 1.0, 1)]), ("undecodable", None)],
    )


def reference_wordpiece(text, token_ids):
    cleaned_text = "".join(
        char
        for char in text
        if char in "\t\n\r" or not regex.match(r"[\p{Cc}\p{Cf}\ufffd]", char)
    )
    normalized_text = "".join(
        char.lower()
        for char in unicodedata.normalize("NFD", cleaned_text)
        if unicodedata.category(char) != "Mn"
    )
    for word in brute_force.split_words(
        regex.sub(r"[\p{P}$+<=>^`|~\p{Unified_Ideograph}]", r" \g<0> ", normalized_text)
    ):
        subword_ids, start = [], 0
        while start < len(word) <= 100:
            prefix = "##" * bool(start)
            end = next(
                (
                    end
                    for end in range(len(word), start, -1)
                    if prefix + word[start:end] in token_ids
                ),
                None,
            )
            if end is None:
                break
            subword_ids.append(token_ids[prefix + word[start:end]])
            start = end
        yield from subword_ids if start == len(word) else [100]


def test_subword_tokenization_matches_reference_wordpiece(spark, tables, tmp_path):
    edge_cases = [
        "",
        "[CLS] [UNK] CAFÉ\u200b\x85x\x0by \ue000 霧雨 a$b ΟΔΟΣ",
        "a" * 100 + " " + "a" * 101,
        "a " * 600,
    ]
    edge_case_records = make_object_records(
        "reviews",
        {"odd/a.jsonl": "\n".join(json.dumps({"text": text}) for text in edge_cases)},
    )
    vocabulary = read_records(tables, "subword_vocab")
    records = (
        read_records(tables, "bucket_objects", bucket="reviews") + edge_case_records
    )
    source = write_tables(tmp_path, bucket_objects=records, subword_vocab=vocabulary)
    token_ids = {
        entry["token"]: entry["token_id"]
        for entry in sorted(vocabulary, key=lambda entry: -entry["token_id"])
    }
    objects_df = spark.read.parquet(f"{source}/bucket_objects.parquet")
    lines = reviews.parse_review_lines(objects_df).filter("text IS NOT NULL").collect()
    encoded = [
        (line, [101, *list(reference_wordpiece(line.text, token_ids))[:510], 102])
        for line in lines
    ]
    max_length_by_split = {
        line.split: len(ids)
        for line, ids in sorted(encoded, key=lambda pair: len(pair[1]))
    }

    def build_padded_row(line, ids):
        padding = [0] * (max_length_by_split[line.split] - len(ids))
        return (
            line.object_name,
            line.line_no,
            line.split,
            len(ids),
            ids + padding,
            [1] * len(ids) + padding,
        )

    assert_rows(
        reviews.subword_tokenize_padded(spark, source),
        [build_padded_row(*pair) for pair in encoded],
    )


def test_subword_tokenization_supports_large_vocabulary(spark, tmp_path):
    vocabulary_df = spark.range(200, 2**20 + 300).selectExpr(
        "id AS token_id", "concat('w', id) AS token"
    )
    vocabulary_df = vocabulary_df.union(spark.sql("VALUES (150, '##x'), (151, '##x')"))
    lines = "\n".join(
        json.dumps({"text": text}) for text in ["\u200b W1048800x w200y w201 w202", ""]
    )
    source = write_tables(
        tmp_path,
        bucket_objects=make_object_records("reviews", {"train/a.jsonl": lines}),
    )
    result_df = reviews.subword_tokenize_padded(
        spark, source, vocabulary=vocabulary_df, max_length=6
    )
    expected = [(1, [101, 1048800, 150, 100, 201, 102]), (2, [101, 102, 0, 0, 0, 0])]
    assert_rows(result_df.select("line_no", "input_ids"), expected)
    assert dict(result_df.dtypes)["input_ids"] == "array<bigint>"
