import pytest

from regnet.operators import matrix as M
from regnet.plans import matrix_reports as Q
from regnet.plans import sql as S
from tests.oracle import assert_same_rows, duck

NAMES = ["integer_counts_check", "choose_count_layer", "common_db_genes",
         "drop_unexpressed_genes", "log1p_counts", "gene_totals", "matrix_totals",
         "db_gene_counts", "prepare_expression_matrix"]


@pytest.mark.parametrize("name", NAMES)
def test_matrix_queries_match_sql(spark, sf001, name):
    n = assert_same_rows(getattr(Q, name)(spark, sf001), duck(sf001), S.load(name))
    assert n > 0


def test_prepared_matrix_has_no_repeated_entries(spark, sf001):
    df = Q.prepare_expression_matrix(spark, sf001)
    assert df.count() == df.select("cell_id", "gene_id").distinct().count()


def test_prepared_matrix_of_odd_rows(spark):
    # made-up counts: repeated rows, a gene that sums to zero, one without a count, one counted in an
    # unlisted cell only, one that is missing from a database, and rows without cell or gene
    counts = spark.createDataFrame(
        [("c1", "a", 1.0), ("c1", "a", 1.0), ("c2", "a", 0.0), ("c1", "zero", 2.0), ("c1", "zero", 2.0),
         ("c2", "zero", -2.0), ("c1", "empty", None), ("other", "b", 3.0), ("c1", "one_db", 4.0),
         (None, "unplaced", 5.0), ("c2", None, 6.0)], "cell_id string, gene_id string, cnt double") \
        .selectExpr("*", "'X' layer")
    genes = spark.createDataFrame([(g,) for g in ("a", "a", "zero", "empty", "b", "one_db", "unplaced", None)], "gene_id string")
    rankings = genes.selectExpr("'x' db", "gene_id").union(genes.filter("gene_id <> 'one_db'").selectExpr("'y' db", "gene_id"))
    cells = spark.createDataFrame([("c1",), ("c2",), (None,)], "cell_id string")
    for store in (None, lambda kept: kept.localCheckpoint()):
        matrix, kept = M.prepared_matrix(counts, genes, rankings, cells, "X", store=store)
        assert sorted(r.gene_id for r in kept.collect()) == ["a", "b", "unplaced"]
        assert [tuple(r) for r in matrix.collect()] == [("c1", "a", 1.0)]


def test_genes_are_summed_before_they_are_joined(spark):
    entries = spark.createDataFrame([("c", "a", 1.0)], "cell_id string, gene_id string, cnt double")
    listed = spark.createDataFrame([("a",)], "gene_id string")
    plan = M.expressed_genes(entries, listed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.index("Aggregate")


def test_choose_layer_branches(spark):
    # made-up two-layer matrices exercising each branch of the layer choice
    def frame(rows):
        return spark.createDataFrame(rows, "cell_id string, gene_id string, cnt double, layer string")
    assert M.choose_layer(frame([("c", "g", 1.0, "X"), ("c", "g", 1.0, "counts")]))[0] == "X"
    with pytest.warns(UserWarning):
        assert M.choose_layer(frame([("c", "g", 1.5, "X"), ("c", "g", 2.0, "counts")])) == \
            ("counts", "counts_layer")
    with pytest.warns(UserWarning):
        assert M.choose_layer(frame([("c", "g", 1.5, "X"), ("c", "g", 2.5, "counts")])) == \
            ("X", "no_integer_layer")
    with pytest.raises(ValueError, match="lacks layer"):
        M.choose_layer(frame([("c", "g", 1.0, "X")]), require_layers=("X", "counts"))


def test_common_genes_without_rankings_keeps_all(spark):
    genes = spark.createDataFrame([("a",), ("b",)], "gene_id string")
    rankings = spark.createDataFrame([], "db string, motif_id string, gene_id string, rnk int")
    assert sorted(r[0] for r in M.common_db_genes(genes, rankings).collect()) == ["a", "b"]


def test_gene_lists_are_compared_as_sets(spark):
    a = spark.createDataFrame([("a",), ("b",)], "gene_id string")
    b = spark.createDataFrame([("b",), ("c",), ("d",)], "gene_id string")
    r = M.gene_universe_diff(a, b).first()
    assert (r["same"], r["n_only_subset"], r["n_only_full"]) == (False, 1, 2)
    with pytest.raises(ValueError):
        M.assert_same_genes(a, b)
