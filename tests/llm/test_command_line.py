import pytest
from pyspark.errors import AnalysisException

from prodrome.llm.__main__ import main
from tests.llm.corpus import make_corpus_df


def test_command_writes_output_and_fails_if_path_exists(spark, tmp_path):
    # The email address is synthetic test data.
    make_corpus_df(spark, [(1, "write to ada@example.org"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    args = ["personal-data", str(tmp_path), f"{tmp_path}/found"]
    main(args, spark)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args, spark)
    assert dict(spark.read.parquet(args[-1]).select("doc_id", "spans").collect()) == {
        1: "email:9:24",
        2: "",
    }
