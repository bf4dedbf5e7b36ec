"""Subcommands for the batch jobs."""

from argparse import Namespace
from decimal import Decimal

from pyspark.sql import SparkSession

from flowtable.cli.commands import OUTPUT_ARGS, CommandRegistry, argument, deliver
from flowtable.graph.components import connected_components
from flowtable.graph.pagerank import pagerank, pagerank_until_converged
from flowtable.graph.property_graph import PropertyGraph
from flowtable.graph.triangles import count_triangles
from flowtable.jobs import (
    files,
    flowers,
    movies,
    numbers,
    payments,
    people,
    profiles,
    students,
    words,
)
from flowtable.ml.text_classifier import TextClassifier
from flowtable.ml.text_features import compute_tfidf
from flowtable.operators.partitioning import by_remainder
from flowtable.queries.catalogue import get_all_queries, get_query_description
from flowtable.sources.cells import CellTable
from flowtable.sources.files import FORMATS, read_table, write_table
from flowtable.sources.jdbc import Database
from flowtable.sources.json_lines import classify_lines, infer_member_types
from flowtable.sources.text import read_lines, read_ordered_lines

COMMANDS = CommandRegistry()

_SOURCE_ARG = argument("source", "input file, folder or glob")
_TARGET_ARG = argument("target", "output folder, which must not exist")
_CELL_TABLE_ARG = argument("table", "folder of the cell table")
_TEXTS_ARG = argument("texts", "Parquet table of texts")
_TEXT_COLUMN_ARG = argument("--text", "column of the text", default="text_body")
_GRAPH_ARGS = (
    argument("vertices", "Parquet table with vertex_id"),
    argument("edges", "Parquet table with src_id and dst_id"),
)


@COMMANDS.add(_SOURCE_ARG, *OUTPUT_ARGS)
def word_count(spark: SparkSession, options: Namespace) -> None:
    """Count word occurrences in text files."""
    deliver(words.count_words_in_files(spark, options.source), options)


@COMMANDS.add(_SOURCE_ARG, *OUTPUT_ARGS)
def max_min(spark: SparkSession, options: Namespace) -> None:
    """Find the maximum and minimum integers in number files."""
    deliver(numbers.find_extremes(spark, options.source), options)


@COMMANDS.add(_SOURCE_ARG, _TARGET_ARG)
def merge_sort(spark: SparkSession, options: Namespace) -> None:
    """Merge number files into one numbered output in ascending order."""
    numbers.merge_sort(spark, options.source, options.target)


@COMMANDS.add(
    _SOURCE_ARG,
    _TARGET_ARG,
    argument("--files", "number of files", type=int, default=10),
    argument(
        "--in-folders",
        "write each file as a folder of parts, in parallel",
        action="store_true",
    ),
)
def spread_numbers(spark: SparkSession, options: Namespace) -> None:
    """Partition integers into files by value modulo the file count."""
    lines = read_lines(spark, options.source)
    numbers.write_partitioned_numbers(
        lines, options.target, by_remainder, options.files, options.in_folders
    )


@COMMANDS.add(
    _SOURCE_ARG,
    argument("--places", "length of the ranking", type=int, default=5),
    *OUTPUT_ARGS,
)
def top_payments(spark: SparkSession, options: Namespace) -> None:
    """Rank the largest payments in order files."""
    deliver(payments.get_top_payments(spark, options.source, options.places), options)


@COMMANDS.add(_SOURCE_ARG, _TARGET_ARG)
def secondary_sort(spark: SparkSession, options: Namespace) -> None:
    """Sort comma-separated lines descending by their first two integers."""
    payments.secondary_sort(spark, options.source, options.target)


@COMMANDS.add(_SOURCE_ARG, _TARGET_ARG)
def load_payments(spark: SparkSession, options: Namespace) -> None:
    """Load payment lines into a typed table and quarantine malformed records."""
    payments.validate_and_load(read_lines(spark, options.source), options.target)


@COMMANDS.add(_SOURCE_ARG, *OUTPUT_ARGS)
def payment_reports(spark: SparkSession, options: Namespace) -> None:
    """Aggregate payments per user, per product and overall."""
    deliver(payments.summarise_payments(read_lines(spark, options.source)), options)


@COMMANDS.add(
    argument("ratings", "files of user::movie::stars lines"),
    argument("movies", "files of movie::title lines"),
    _TARGET_ARG,
    argument(
        "--above", "the mean that a movie must exceed", type=Decimal, default=Decimal(4)
    ),
)
def top_rated_movies(spark: SparkSession, options: Namespace) -> None:
    """Save movies whose mean rating exceeds a threshold (four stars by default)."""
    movies.save_top_rated(
        spark, options.ratings, options.movies, options.target, options.above
    )


@COMMANDS.add(_SOURCE_ARG, _TARGET_ARG)
def copy_text(spark: SparkSession, options: Namespace) -> None:
    """Copy text files line by line."""
    files.copy_text(spark, options.source, options.target)


@COMMANDS.add(
    _SOURCE_ARG,
    argument("source_format", "format of the input", choices=FORMATS),
    _TARGET_ARG,
    argument("target_format", "format of the output", choices=FORMATS),
    argument("--schema", "columns of the input, such as 'name string, age int'"),
    argument(
        "--single-lines",
        "no CSV value holds a line break, so large files can be split",
        action="store_true",
    ),
)
def convert(spark: SparkSession, options: Namespace) -> None:
    """Convert a table to another file format."""
    df = read_table(
        spark,
        options.source,
        options.source_format,
        options.schema,
        not options.single_lines,
    )
    write_table(df, options.target, options.target_format)


@COMMANDS.add(_SOURCE_ARG, *OUTPUT_ARGS)
def classify_json(spark: SparkSession, options: Namespace) -> None:
    """Classify input lines as JSON objects, arrays or parse errors."""
    deliver(classify_lines(read_lines(spark, options.source)), options)


@COMMANDS.add(_SOURCE_ARG, *OUTPUT_ARGS)
def infer_json(spark: SparkSession, options: Namespace) -> None:
    """Infer member names and types from JSON Lines files."""
    deliver(infer_member_types(read_lines(spark, options.source)), options)


@COMMANDS.add(_SOURCE_ARG, _TARGET_ARG)
def export_profiles(spark: SparkSession, options: Namespace) -> None:
    """Export the names and ages of JSON profiles as CSV."""
    profiles.export_names_and_ages(spark, options.source, options.target)


@COMMANDS.add(
    _SOURCE_ARG,
    argument("schema", "fields of a line, such as 'name string, age int'"),
    argument("statement", "SQL text"),
    argument("--view", "name of the records in the statement", default="records"),
    argument("--delimiter", "text between fields", default=","),
    *OUTPUT_ARGS,
)
def sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL on delimited text files."""
    result_df = people.query_records(
        spark,
        options.source,
        options.schema,
        options.view,
        options.statement,
        options.delimiter,
    )
    deliver(result_df, options)


@COMMANDS.add(_SOURCE_ARG, argument("table", "database table"))
def append_staff(spark: SparkSession, options: Namespace) -> None:
    """Append staff records to the database configured by spark.flowtable.jdbc.* settings."""
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit("set spark.flowtable.jdbc.url to the address of the database")
    people.append_staff(read_lines(spark, options.source), database, options.table)


@COMMANDS.add(_SOURCE_ARG, _CELL_TABLE_ARG)
def put_students(spark: SparkSession, options: Namespace) -> None:
    """Write student records to a cell table as new versions."""
    students.put_students(
        read_ordered_lines(spark, options.source), CellTable(spark, options.table)
    )


@COMMANDS.add(_CELL_TABLE_ARG, *OUTPUT_ARGS)
def scan_students(spark: SparkSession, options: Namespace) -> None:
    """Read the current record for each student from a cell table."""
    deliver(students.scan_students(CellTable(spark, options.table)).students, options)


@COMMANDS.add(
    *_GRAPH_ARGS,
    argument(
        "--damping", "share of a score that is passed on", type=float, default=0.85
    ),
    argument(
        "--tolerance", "relative error at which to stop", type=float, default=0.001
    ),
    argument("--rounds", "run exactly this many rounds instead", type=int),
    *OUTPUT_ARGS,
)
def rank_vertices(spark: SparkSession, options: Namespace) -> None:
    """Compute the PageRank score of each vertex in a graph."""
    graph = _read_graph(spark, options)
    if options.rounds is None:
        deliver(
            pagerank_until_converged(graph, options.tolerance, options.damping), options
        )
    else:
        deliver(pagerank(graph, options.rounds, options.damping), options)


@COMMANDS.add(*_GRAPH_ARGS, *OUTPUT_ARGS)
def find_components(spark: SparkSession, options: Namespace) -> None:
    """Label each vertex in a graph with its connected component."""
    deliver(connected_components(_read_graph(spark, options)), options)


@COMMANDS.add(*_GRAPH_ARGS, *OUTPUT_ARGS)
def find_triangles(spark: SparkSession, options: Namespace) -> None:
    """Count the neighbours and triangles of each vertex in a graph."""
    deliver(count_triangles(_read_graph(spark, options)), options)


def _read_graph(spark: SparkSession, options: Namespace) -> PropertyGraph:
    return PropertyGraph(
        spark.read.parquet(options.vertices), spark.read.parquet(options.edges)
    )


@COMMANDS.add(
    _SOURCE_ARG,
    argument(
        "--method", "kind of classifier", choices=("logistic", "tree"), default="tree"
    ),
    argument("--without", "species to leave out"),
)
def classify_flowers(spark: SparkSession, options: Namespace) -> None:
    """Train a classifier on flower measurements and print its metrics on a held-out test set."""
    classifier = (
        flowers.decision_tree() if options.method == "tree" else flowers.elastic_net()
    )
    measurements = flowers.parse_flowers(
        read_ordered_lines(spark, options.source), options.without
    )
    evaluation = flowers.train_and_evaluate(measurements, classifier)
    evaluation.confusion.orderBy("label", "predicted").show(truncate=False)
    print(f"accuracy {evaluation.accuracy}, weighted F1 {evaluation.weighted_f1}")


@COMMANDS.add(
    _TEXTS_ARG,
    argument("model", "folder for the model, which must not exist"),
    _TEXT_COLUMN_ARG,
    argument("--label", "column of the 0/1 label", default="text_label"),
)
def train_text_classifier(spark: SparkSession, options: Namespace) -> None:
    """Train a text classifier and save it."""
    TextClassifier.fit(
        spark.read.parquet(options.texts), options.text, options.label
    ).save(options.model)


@COMMANDS.add(
    _TEXTS_ARG,
    _TEXT_COLUMN_ARG,
    argument("--id", "column that identifies a text", default="text_id"),
    *OUTPUT_ARGS,
)
def weigh_terms(spark: SparkSession, options: Namespace) -> None:
    """Compute the TF-IDF weight of each term in each document."""
    deliver(
        compute_tfidf(
            spark.read.parquet(options.texts).select(options.id, options.text),
            options.text,
        ),
        options,
    )


@COMMANDS.add(
    argument(
        "name", "one of the queries below", choices=get_all_queries(), metavar="name"
    ),
    argument("tables", "folder with the Parquet tables"),
    *OUTPUT_ARGS,
    epilog="\n".join(
        f"{name}\n    {get_query_description(query)}"
        for name, query in get_all_queries().items()
    ),
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query."""
    deliver(get_all_queries()[options.name](spark, options.tables), options)
