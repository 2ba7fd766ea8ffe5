"""End-to-end tests of the file-based CLI commands. The malformed input lines are synthetic."""

import re

import pytest

from keyloom import cli
from keyloom.sources.model_files import load_model
from tests.comparison import rows
from tests.helpers import write_text_file, read_output_lines

KEYWORDS = [
    *(f"red box {i}\t1" for i in range(6)),
    "box red\t-",
    *(f"blue pen {i}\t2" for i in range(6)),
    "Blue pen\t3x",
]


class Workspace:
    """A directory of test inputs and outputs. In a command, ``@name`` expands to its path."""

    def __init__(self, folder):
        self.folder = folder

    def put(self, name, *lines):
        write_text_file(self.folder / name, lines)

    def run(self, command):
        cli.main([arg.replace("@", f"{self.folder}/") for arg in command.split()])

    def lines(self, name):
        return read_output_lines(self.folder / name)

    def sorted(self, name):
        return sorted(self.lines(name))

    def files(self, name):
        return sorted((self.folder / name).rglob("*"))


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(tmp_path)


def round_floats(lines):
    return [
        re.sub(r"\d\.\d+", lambda match: str(round(float(match[0]), 2)), line)
        for line in lines
    ]


def make_title_line(keyword, title):
    return "\t".join([keyword, title, *["-"] * 9])


def test_main_job_persists_every_stage_and_overwrites_previous_output(work):
    work.put("in/keywords", *KEYWORDS)
    work.put("out/labels/part-stale", "stale\t9")
    work.run("classify-keyword-files @in @out")
    assert work.lines("out/labels") == [
        *KEYWORDS[:6],
        "box red\t1",
        *KEYWORDS[7:13],
        "Blue pen\t2",
    ]
    assert [line.split(" ")[0] for line in work.sorted("out/predictions")] == [
        "14\t2",
        "7\t1",
    ]
    assert len(work.lines("out/features/labeled")) == 12
    assert [line.split()[1] for line in work.lines("out/features/unlabeled")] == [
        "-999"
    ] * 2
    # Only the n-gram "b" occurs in at least ten keywords, and it occurs in every keyword.
    assert work.lines("out/dictionaries/char_ngrams") == []
    assert "bluepen" in [
        line.split()[1] for line in work.lines("out/dictionaries/word_pairs")
    ]

    files_before = work.files("out")
    work.put("new", "known\t1", "a pen, blue\t-")
    work.run("classify-delivery @out @new @answers")
    assert [line.split()[:2] for line in work.lines("answers")] == [["2", "2"]]
    assert work.files("out") == files_before


def test_failed_stage_aborts_main_job(work):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        work.run("classify-keyword-files @missing @out")
    assert work.files("out") == []


def test_title_and_user_features_classify_ambiguous_keywords(work):
    work.put("keywords", "k1\t1", "k2\t2", "k3\t-", "k4\t-", "k5\t-", "k6\t-")
    work.put(
        "titles",
        *(make_title_line(f"k{n}", ["even", "odd"][n % 2]) for n in range(1, 5)),
        "short",
    )
    work.put("users", "k1\tann", "k5\tann", "k2\tbo", "k6\tbo")
    work.run("classify-with-side-files @keywords @titles @users @out")
    assert [line[-1] for line in work.lines("out/labels")] == list("121212")
    assert work.lines("out/rejected/titles") == ["short"]
    with pytest.raises(ValueError, match="not just keyword text"):
        work.run("classify-delivery @out @keywords @answers")


def test_train_predict_evaluate_and_merge(work, capsys):
    work.put("data", "1\t1 1:1", "2\t2 1:-1", "10\t-999 1:-2", "3\t1 1:")
    work.run(
        "train-files @data @model --bias 0 --cost 0.25 --tolerance 1e-6 --rejects @rejected"
    )
    assert work.lines("model")[0] == "1 2 0.000000"
    assert round_floats(work.lines("model")[1:]) == ["1\t0.5 ", "2\t-0.5 "]
    assert work.lines("rejected") == ["3\t1 1:"]
    work.run("predict-files @data @model @predicted")
    assert round_floats(work.sorted("predicted")) == [
        "1\t1 0.5",
        "10\t2 1.0",
        "2\t2 0.5",
    ]
    work.run("evaluate-files @data @predicted 0")
    assert "|0.0|3|2|0.666" in capsys.readouterr().out.replace(" ", "")

    work.put("keywords", "10\tten", "9\tnine", "8\teight", "1\tone")
    work.put("labels", "1\t7", "9\t-999", "8\t5")
    work.run("merge-result-files @keywords @labels @predicted @result")
    assert work.lines("result") == ["one\t1", "\t2", "eight\t5", "nine\t", "ten\t2"]


def test_high_dimensional_model_is_saved_as_text(spark, work):
    work.put("data", "1\t2147483647 60000000:1")
    work.run("train-files @data @model --bias 0")
    header, line = work.lines("model")
    assert header == "60000000 1 0.000000" and line.count(" ") == 60_000_000
    weights = rows(load_model(spark, f"{work.folder}/model").weights)
    assert weights == [(2147483647, 60_000_000, pytest.approx(2 / 3, abs=0.05))]


def test_integer_boundary_values_round_trip_between_commands(work, capsys):
    boundary_line = f"{-(2**63)}\t2147483647 {2**63 - 1}:1.0"
    overflow_lines = ["1\t2147483648", f"1\t1 {2**63}:1", f"{2**63}\t1"]
    work.put("data", boundary_line, "2\t1", *overflow_lines)
    work.run("import-examples @data @table --rejects @rejected")
    work.run("export-examples @table @keyed")
    work.run("split-unlabeled-files @keyed @train @rest")
    assert (work.sorted("train"), work.lines("rejected")) == (
        [boundary_line, "2\t1"],
        overflow_lines,
    )
    work.put("predicted", f"{-(2**63)}\t2147483647 1.0")
    work.run("evaluate-files @train @predicted 0")
    assert "|0.0|2|1|0.5|" in capsys.readouterr().out.replace(" ", "")
    work.run("import-examples @keyed @table --short-numbers --rejects @rejected")
    assert work.lines("rejected") == [boundary_line]


def test_validation_prints_every_run(work, capsys):
    work.put("data", *(f"{n}\t{n % 2} {n % 2 + 1}:1" for n in range(40)))
    work.run("validate-files @data --n-runs 2 --fold 2")
    output = capsys.readouterr().out.replace(" ", "")
    run_rows = re.findall(r"\|(\d)\|(\d+)\|(\d+)\|1.0\|1.0\|", output)
    assert [(run, int(n_train) + int(n_test)) for run, n_train, n_test in run_rows] == [
        ("1", 40),
        ("2", 40),
    ]


def test_update_retains_hard_examples_and_leaves_old_model_unchanged(
    spark, work, capsys
):
    work.put("model", "2 1 0", "1\t2 0")
    work.put("data", "1\t1 1:1", "2\t2 2:1", "3\t-999 2:1")
    work.run("update-model @data @model @new")
    assert capsys.readouterr().out == "n_dropped: {1: 1, 2: 0}\n"
    retained_df = spark.read.parquet(f"{work.folder}/new/retained").select(
        "id", "classes"
    )
    assert rows(retained_df) == [(1, [2]), (2, [1, 2])]
    assert load_model(spark, f"{work.folder}/new/model").labels == (1, 2)
    assert (work.folder / "model").read_text() == "2 1 0\n1\t2 0\n"


def test_blocks_are_merged_at_given_offsets(work):
    work.put("labels", "1\t4")
    work.put("a", "1\t2:1")
    work.put("b", "1\t3:4")
    work.run("merge-blocks @labels @examples @a @b --offsets 2147483000 10")
    assert work.lines("examples") == ["1\t4 13:2.0 2147483002:0.5"]
    with pytest.raises(Exception, match="blocks overlap"):
        work.run("merge-blocks @labels @examples @a @b --offsets 0 1")


def test_training_set_commands(work, capsys):
    work.put("data", "1\t1 1:1.0 2:1.0", "2\t2 2:1.0", "3\t-999 1:2.0")
    work.put("model", "2 2 0", "1\t1.5 1", "2\t0 -2")
    work.put("predicted", "3\t1 1.0")
    work.run("split-unlabeled-files @data @train @rest")
    work.run("pseudo-label-files @train @rest @predicted @grown")
    assert work.sorted("grown") == [*work.sorted("train"), "3\t1 1:2.0"]
    work.run("select-feature-files @train @model @thin")
    assert work.sorted("thin") == ["1\t1 1:1.0", "2\t2 2:1.0"]
    work.run("profile-files @data @classes")
    assert work.lines("classes") == ["1", "2"]
    stdout_lines = set(capsys.readouterr().out.splitlines())
    assert {"n_added: 1", "n_fell_back: 1", "max_idx: 2"} <= stdout_lines

    work.run("fit-lift-files @data @lift")
    assert work.sorted("lift") == ["1\t1.5", "2\t1.5"]
    work.run("reweight-files @rest @lift @reweighted")
    assert work.lines("reweighted") == ["3\t1:1.0"]
    work.run("split-holdout-files @grown @kept @held --fold 1")
    assert (work.lines("kept"), work.sorted("held")) == ([], work.sorted("grown"))


def test_saved_dictionary_is_reused_unchanged(work):
    work.put("keywords", "1\t北京花", "2\t北京", "3\tother")
    work.put("lexicon", "北京")
    work.run(
        "tokenize-keywords @keywords @tokens --tokenizer word_pairs --lexicon @lexicon"
    )
    assert work.sorted("tokens") == ["1\t北京 北京花 花", "2\t北京", "3\tother"]
    work.run("vectorize-tokens @tokens @dictionary @vectors")
    assert work.sorted("vectors") == ["1\t1:1.0", "2\t1:1.0"]

    files_before = work.files("dictionary")
    work.put("later", "7\tnew 北京", "8\tnew")
    work.run("vectorize-tokens @later @dictionary @vectors --binary")
    assert (work.lines("vectors"), work.files("dictionary")) == (
        ["7\t1:1.0"],
        files_before,
    )


def test_builds_side_feature_blocks_step_by_step(work):
    work.put("raw", "pen\t1", "box\t-")
    work.put("users", "pen\tann ", "cap\tann ", "box\tbo")
    work.run("split-keyword-files @raw @split")
    work.run("fit-users @users @buyers")
    assert work.lines("buyers") == ["ann \t2"]
    work.run("vectorize-users @users @buyers @by-keyword")
    assert work.sorted("by-keyword") == ["box\t", "cap\t1:1.0", "pen\t1:1.0"]
    work.run("rekey-files @split/keywords @by-keyword @by-id")
    work.put("other", "1\t1:0.6 3:0.8", "9\t1:1")
    work.run("merge-blocks @split/labels @examples @other @by-id")
    assert work.sorted("examples") == [
        "1\t1 1:0.3 3:0.4 4:0.5",
        "2\t-999",
        "9\t-999 1:0.5",
    ]


def test_builds_idf_examples_from_token_records(work):
    work.put("records", "1\ta b\ta|b\t4", "2\ta\ta|a\t5", "3\tc\tc\t-999")
    work.run("fit-idf-dictionary @records @dictionary --n-docs 4")
    assert work.lines("dictionary") == ["a\t0.6931471805599453"]
    work.run("vectorize-by-idf @records @dictionary @examples")
    assert work.sorted("examples") == ["1\t4 1:1.0", "2\t5 1:1.0", "3\t-999"]


def test_malformed_title_lines_are_reported_quarantined_or_fatal(work, capsys):
    work.put(
        "titles",
        make_title_line("pen", "Blue ink"),
        "",
        "cut\toff",
        make_title_line("pen", "again"),
    )
    work.run("audit-files @titles @report")
    assert (work.lines("report"), capsys.readouterr().out) == (
        ["2,", "3,cut\toff"],
        "n_bad: 2\n",
    )
    work.run("tokenize-titles @titles @tokens --rejects @rejected")
    assert (work.lines("tokens"), work.lines("rejected")) == (
        ["pen\tblue ink"],
        ["cut\toff"],
    )
    with pytest.raises(ValueError, match="invalid line"):
        work.run("import-titles @titles @table --strict")


def test_examples_round_trip_through_parquet(spark, work):
    work.put("plain", "1 2:0.5", "", "-999")
    work.run("import-examples @plain @table --layout plain")
    assert rows(spark.read.parquet(f"{work.folder}/table")) == [
        (1, 1, [(2, 0.5)]),
        (3, None, []),
    ]
    work.run("export-examples @table @keyed")
    assert work.sorted("keyed") == ["1\t1 2:0.5", "3\t-999"]


def test_lines_with_duplicate_ids_are_scored_separately_after_import(work, caplog):
    work.put("keyed", "1\t1 1:1", "1\t1 1:2", "2\t1 1:")
    work.put("model", "1 1 0", "1\t1.5")
    work.run("import-examples @keyed @table")
    assert "skipping 1 invalid lines" in caplog.text
    work.run("predict-files @table @model @predicted")
    assert work.lines("predicted") == ["1\t1 3.0"]


def test_standard_examples_table_is_accepted_without_conversion(work, odd_dir):
    work.run(
        f"self-train-files {odd_dir}/examples.parquet @grown --max-rounds 1 --threshold 99"
    )
    assert len(work.lines("grown")) == 35
    assert "-8\t1 1:0.5" in work.lines("grown")


def test_compaction_overwrites_or_appends_and_skips_directories(work):
    work.put("in/a[2]", "three")
    work.put("in/a-folder/inner", "skipped")
    work.put("in/b", "four")
    (work.folder / "in/a1").write_text("one\n\ntwo")
    input_files = work.files("in")
    work.run("compact-files @in/b @out")
    work.run("compact-files @in/a* @out --n-files 2")
    work.run("compact-files @in/b @out --append")
    assert work.lines("out") == ["one", "", "two", "three", "four"]
    with pytest.raises(ValueError, match="would replace the input"):
        work.run("compact-files @in/a* @in")
    assert work.files("in") == input_files
