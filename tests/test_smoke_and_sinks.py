import uuid

from pyspark.sql import functions as F
from tickflow.plans.smoke import range_sum
from tickflow.plans.words import word_count_job
from tickflow.session import work_dir


def test_range_sum(spark):
    assert range_sum(spark).first().total == 4950


def test_word_job_rolls_part_files(spark):
    src = work_dir(spark, "test-roll-in")
    spark.createDataFrame([(" ".join(f"w{i}" for i in range(50)),)], "value string").write.text(src)
    out = work_dir(spark, "test-roll-out")
    assert word_count_job(spark, src, out, max_lines_per_file=10).count() == 50
    files = spark.read.text(out).select(F.input_file_name()).distinct().count()
    assert files >= 5
