"""Test the text file jobs and their CLI. All input lines are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from storyweave.cli import main
from storyweave.plans import text_files
from storyweave.sources.text_files import read_lines, write_lines
from tests import brute_force
from tests.samples import SMALL_CORPUS, story_corpus
from tests.support import force_large_input_paths, assert_same_rows, frame, rows

EDGE_CASE_LINES = [
    "\ufeffmarked",
    "",
    " ",
    "",
    '"quoted", \\n',
    "a\tb\x85c\u2028d\x7f",
    "\xe9",
    "e\u0301",
]


def write_text_folders(folder, lines, n_folders=3) -> str:
    for index in range(n_folders):
        batch_dir = folder / f"posts-{index}"
        batch_dir.mkdir(parents=True)
        (batch_dir / "part-0").write_bytes(
            "".join(f"{line}\n" for line in lines[index::n_folders]).encode("utf-8-sig")
        )
        (batch_dir / "part-1").touch()
        (batch_dir / "_SUCCESS").write_text("marker\n")
    (folder / "other").write_text("not a post\n")
    return f"{folder}/posts*"


def test_read_lines_preserves_content(spark, tmp_path):
    pattern = write_text_folders(tmp_path, EDGE_CASE_LINES)
    (tmp_path / "posts.txt").write_bytes(b"windows\r\nno line end")
    expected = [(line,) for line in [*EDGE_CASE_LINES, "windows", "no line end"]]
    assert rows(read_lines(spark, pattern).select("text")) == rows(expected)


def test_lines_round_trip_at_start_of_file(spark, tmp_path):
    write_lines(
        frame(spark, "part int, text string", enumerate(EDGE_CASE_LINES)),
        f"{tmp_path}/lines",
        "part",
    )
    assert rows(read_lines(spark, f"{tmp_path}/lines").select("text")) == rows(
        zip(EDGE_CASE_LINES)
    )


def test_doc_ids_are_independent_of_file_layout(spark, tmp_path):
    lines = EDGE_CASE_LINES + ["again"] * 50
    baseline_rows = rows(
        text_files.import_text_files(
            spark, write_text_folders(tmp_path / "a", lines), f"{tmp_path}/out"
        )
    )
    with force_large_input_paths(spark, 100):
        reordered_df = text_files.import_text_files(
            spark, write_text_folders(tmp_path / "b", lines[::-1], 5), f"{tmp_path}/out"
        )
    assert rows(reordered_df) == baseline_rows
    assert len({doc_id for *_, doc_id in baseline_rows}) == len(lines)
    expected = [
        (text, index + 1, n) for text, n in Counter(lines).items() for index in range(n)
    ]
    assert rows(reordered_df.drop("doc_id")) == rows(expected)


def test_vectorize_writes_tf_idf_and_vector_tables(spark, tmp_path):
    pattern = write_text_folders(tmp_path, list(SMALL_CORPUS.values()))
    terms_df = text_files.vectorize_text_files(spark, pattern, f"{tmp_path}/out")
    assert_same_rows(
        terms_df.filter("term = 'pizza'"), [("pizza", 2, 0.602060, 0.5, 0.401373)], 1e-6
    )
    tf_df, idf_df, vectors_df = (
        spark.read.parquet(f"{tmp_path}/out/weights/{name}")
        for name in ("tf", "idf", "vectors")
    )
    assert (tf_df.count(), idf_df.count(), vectors_df.count()) == (20, 12, 8)
    assert rows(vectors_df.filter("text = ''").select("vector")) == [([],)]


def test_lines_are_clustered_in_byte_order(spark, tmp_path):
    lines = list(story_corpus().values())
    texts = dict(enumerate(sorted(lines, key=str.encode)))
    neighbors = brute_force.build_text_graph(texts)
    clusters = brute_force.one_hop(neighbors)
    sizes = Counter(clusters.values())
    expected = {
        (
            text,
            lines.count(text),
            len(neighbors.get(key, ())) >= 2,
            texts.get(seed),
            sizes.get(seed),
        )
        for key, text in texts.items()
        for seed in [clusters.get(key)]
    }
    assert_same_rows(
        text_files.cluster_text_files(
            spark, write_text_folders(tmp_path, lines), f"{tmp_path}/out"
        ),
        expected,
    )
    report_df = spark.read.parquet(f"{tmp_path}/out/report/clusters").select(
        "size", "text"
    )
    assert_same_rows(
        report_df, [(sizes[seed], texts[key]) for key, seed in clusters.items()]
    )


def test_cli_rerun_overwrites_report(spark, tmp_path):
    command = [
        "cluster-files",
        "--input",
        write_text_folders(tmp_path, list(SMALL_CORPUS.values())),
        "--output",
        f"{tmp_path}/out",
    ]
    for options, expected_sizes in (
        (["--expansion", "transitive"], [5] * 5),
        (["--eps", "0.9", "--min-pts", "2"], [2, 2]),
    ):
        main(command + options)
        assert [
            size
            for (size,) in rows(
                spark.read.parquet(f"{tmp_path}/out/report/clusters").select("size")
            )
        ] == expected_sizes
    assert rows(spark.read.parquet(f"{tmp_path}/out/report/summary")) == [(8,)]


def test_cli_rejects_invalid_threshold(capsys):
    with pytest.raises(SystemExit):
        main(["cluster-files", "--input", "in", "--output", "out", "--eps", "1"])
    assert "threshold" in capsys.readouterr().err
