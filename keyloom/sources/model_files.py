"""Save and load models as Parquet tables of any size, or in a dense text interchange format.

The text format starts with the header ``n_dim n_classes bias``, followed by one
``label<TAB>w1 w2 ...`` line per class, where slot i holds the weight of feature index i. If the
bias is positive, an extra slot holds its weight. Every weight is followed by a space.
"""

from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.bounded import collect_with_limit, create_small_df
from keyloom.functions.text import after_tab, before_tab, is_nonblank
from keyloom.model import BIAS_IDX, MAX_CLASSES, WEIGHTS_SCHEMA, LinearModel
from keyloom.operators.partitioning import spread
from keyloom.session import run_concurrently
from keyloom.sources.keyed_lines import write_keyed_lines
from keyloom.sources.lines import read_lines, write_lines
from keyloom.sources.tables import read_table, save_table
from keyloom.storage import (
    list_data_files,
    is_write_complete,
    check_inputs_not_overwritten,
)

_HEADER_SCHEMA = "labels array<int>, n_dim bigint, bias double, loss string, blocks array<string>, target int"
_SLOTS_PER_CHUNK = 4096
_CHUNK_PATTERN = f"(?:[^ ]++ *+){{1,{_SLOTS_PER_CHUNK}}}+"


def save_model(
    model: LinearModel, path: str, extra_writes: Iterable[Callable] = ()
) -> LinearModel:
    """Save a model as Parquet tables, overwriting existing output, and return the saved model.

    The header acts as a commit marker: it is stored inside the weights directory, so it is deleted
    first and written last. ``extra_writes``, such as saving the model's dictionaries, run in
    between. An interrupted save therefore never appears complete.
    """
    spark = model.weights.sparkSession
    _check_weights_not_overwritten(model, path)
    weights_df = save_table(model.weights.select("label", "idx", "weight"), path)
    run_concurrently(spark, extra_writes)
    header = (
        model.labels,
        model.n_dim,
        model.bias,
        model.loss,
        model.blocks,
        model.target,
    )
    create_small_df(spark, [header], _HEADER_SCHEMA).write.parquet(_header_path(path))
    return LinearModel(weights_df, *header)


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether ``save_model`` has completed at ``path``."""
    return is_write_complete(spark, _header_path(path))


def load_model(
    spark: SparkSession, path: str, legacy_bias: bool = False
) -> LinearModel:
    """Load a Parquet or text model from ``path``. See ``parse_text_model`` for ``legacy_bias``.

    A path ending in ``.parquet`` may also be a weights table with no header, implying a bias of 1.
    """
    if not has_model(spark, path):
        if path.endswith(".parquet"):
            return LinearModel.from_weights(read_table(spark, path, WEIGHTS_SCHEMA))
        return parse_text_model(read_lines(spark, path), legacy_bias)
    [header_file] = list_data_files(spark, _header_path(path))
    header = read_table(spark, header_file, _HEADER_SCHEMA).first()
    labels, n_dim, bias, loss, blocks, target = header
    weights_df = read_table(spark, path, WEIGHTS_SCHEMA)
    return LinearModel(
        weights_df, tuple(labels), n_dim, bias, loss, tuple(blocks), target
    )


def write_text_model(model: LinearModel, path: str) -> None:
    """Write a model in text format, with one line per class and negligible weights set to 0.

    Lines are formatted in parallel chunks and streamed to the output, so they can be any length.
    """
    spark = model.weights.sparkSession
    _check_weights_not_overwritten(model, path)
    n_slots = model.n_dim + (model.bias > 0)
    chunk_size = _SLOTS_PER_CHUNK
    slots_df = (
        model.pruned()
        .weights.selectExpr(
            "label", f"if(idx = {BIAS_IDX}, {model.n_dim}, idx - 1) slot", "weight"
        )
        .where(f"slot < {n_slots}")
        .selectExpr(
            "label",
            f"slot div {chunk_size} AS chunk",
            f"slot % {chunk_size} AS at",
            "weight",
        )
    )
    # End each chunk with a null-weight sentinel row so that its trailing zeros are emitted.
    sentinels_df = (
        create_small_df(spark, [(label,) for label in model.labels], "label int")
        .selectExpr("label", f"explode(sequence(0L, {n_slots // chunk_size})) AS chunk")
        .selectExpr(
            "label",
            "chunk",
            f"least({chunk_size}, {n_slots} - chunk * {chunk_size})",
            "NULL",
        )
    )
    chunks_df = (
        slots_df.union(sentinels_df)
        .groupBy("label", "chunk")
        .agg(F.expr("sort_array(collect_list(struct(at, weight))) AS found"))
        .where(f"chunk = 0 OR chunk * {chunk_size} < {n_slots}")
    )
    dense_weights_expr = """array_join(transform(found, (item, i) ->
        repeat('0 ', item.at - nvl(get(found, i - 1).at, -1) - 1)
        || nvl(item.weight || ' ', '')), '')"""
    suffix_expr = f"if((chunk + 1) * {chunk_size} < {n_slots}, '', ' ')"
    sorted_df = chunks_df.repartitionByRange("label").sortWithinPartitions(
        "label", "chunk"
    )
    fragments_df = sorted_df.selectExpr(
        "label AS key", f"rtrim({dense_weights_expr}) || {suffix_expr} AS text"
    )

    header = f"{model.n_dim} {len(model.labels)} {_format_bias(model.bias)}"
    write_lines(
        spark.range(1, numPartitions=1), F.lit(header), path, file_prefix="1-header"
    )
    if model.labels:
        write_keyed_lines(fragments_df, path, file_prefix="2-classes", append=True)


def parse_text_model(lines_df: DataFrame, legacy_bias: bool = False) -> LinearModel:
    """Parse a text-format model. Raise ``ValueError`` if the class lines do not match the header.

    Older models left the bias slot empty and stored the bias weight in slot ``n_dim``, shared with
    the last feature. Set ``legacy_bias`` to read that layout.
    """
    is_class_line = F.contains("line", F.lit("\t"))
    # Split each line into chunks first so that a task never holds one string per slot at once.
    chunks = F.regexp_extract_all(after_tab("line"), F.lit(_CHUNK_PATTERN), 0)
    parsed_df = spread(lines_df.where(is_nonblank("line")).select("line")).select(
        F.when(~is_class_line, F.col("line")).alias("header"),
        F.when(is_class_line, before_tab("line").try_cast("int")).alias("label"),
        F.when(is_class_line, chunks).alias("chunks"),
    )
    last_chunk_size_expr = "regexp_count(try_element_at(chunks, -1), '[^ ]+')"
    n_slots_expr = f"nvl((size(chunks) - 1) * {_SLOTS_PER_CHUNK} + {last_chunk_size_expr}, 0) AS n_slots"
    summary_df = parsed_df.selectExpr("label", "header", n_slots_expr)
    labels, n_dim, bias = _validate_model_structure(
        collect_with_limit(summary_df, MAX_CLASSES + 1, "model lines")
    )

    weights_df = (
        parsed_df.selectExpr("label", "posexplode_outer(chunks) AS (chunk, text)")
        .selectExpr(
            "label",
            "chunk",
            "posexplode(array_remove(split(text, ' '), '')) (at, number)",
        )
        .withColumn("slot", F.expr(f"chunk * {_SLOTS_PER_CHUNK} + at"))
        .where("number != '0'")
        .selectExpr(
            "label",
            f"bigint(if(slot = {n_dim}, {BIAS_IDX}, slot + 1)) AS idx",
            "nvl(try_cast(number AS double), raise_error('not a weight: ' || number)) AS weight",
        )
        .where("weight != 0")
    )
    if legacy_bias and bias > 0:
        legacy_idx_expr = (
            f"explode(if(idx = {n_dim}, array(idx, {BIAS_IDX}), array(idx))) AS idx"
        )
        weights_df = weights_df.where(f"idx != {BIAS_IDX}").selectExpr(
            "label", legacy_idx_expr, "weight"
        )
    return LinearModel(weights_df, labels, n_dim, bias)


def _validate_model_structure(lines: list) -> tuple[tuple[int, ...], int, float]:
    headers = [line.header.split() for line in lines if line.header is not None]
    if len(headers) != 1 or len(headers[0]) != 3:
        raise ValueError("a text model needs exactly one header 'n_dim n_classes bias'")
    n_dim = int(headers[0][0])
    n_classes = int(headers[0][1])
    bias = float(headers[0][2])
    class_lines = [line for line in lines if line.header is None]
    labels = tuple(line.label for line in class_lines)
    if None in labels or len(set(labels)) != len(labels) or len(labels) != n_classes:
        raise ValueError(
            f"the header announces {n_classes} classes, but the lines are {labels}"
        )
    for line in class_lines:
        if line.n_slots != n_dim + (bias > 0):
            raise ValueError(
                f"class {line.label} has {line.n_slots} weights, against the header"
            )
    return labels, n_dim, bias


def _check_weights_not_overwritten(model: LinearModel, path: str) -> None:
    """Raise if writing to ``path`` would overwrite the files the weights are lazily read from."""
    input_dirs = {
        unquote(file).rpartition("/")[0] for file in model.weights.inputFiles()
    }
    check_inputs_not_overwritten(model.weights.sparkSession, path, *input_dirs)


def _format_bias(bias: float) -> str:
    """Format the bias with the conventional six decimals, unless that would lose precision."""
    formatted = f"{bias:f}"
    return formatted if float(formatted) == bias else repr(bias)


def _header_path(path: str) -> str:
    return f"{path}/_header"
