"""Raw CSV and text files import into tables that the jobs read unchanged."""

from __future__ import annotations

import os

from tablewise.plans import  ratings
from tablewise.sources.files import import_files, snake_case

# Made-up rows in the layout of the public churn files (header names included).
CHURN_HEADER = (
    "State,Account length,Area code,International plan,Voice mail plan,Number vmail messages,"
    "Total day minutes,Total day calls,Total day charge,Total eve minutes,Total eve calls,Total eve charge,"
    "Total night minutes,Total night calls,Total night charge,Total intl minutes,Total intl calls,"
    "Total intl charge,Customer service calls,Churn"
)
CHURN_ROWS = [
    "KS,128,415,No,Yes,25,265.1,110,45.07,197.4,99,16.78,244.7,91,11.01,10.0,3,2.7,1,False",
    "OH,107,415,No,Yes,26,161.6,123,27.47,195.5,103,16.62,254.4,103,11.45,13.7,3,3.7,1,False",
    "NJ,137,415,Yes,No,0,243.4,114,41.38,121.2,110,10.3,162.6,104,7.32,12.2,5,3.29,4,True",
]
# Made-up wine analyses with the public file's header.
WINE = [
    '"fixed acidity";"volatile acidity";"citric acid";"residual sugar";"chlorides";"free sulfur dioxide";'
    '"total sulfur dioxide";"density";"pH";"sulphates";"alcohol";"quality"',
    "7;0.27;0.36;20.7;0.045;45;170;1.001;3;0.45;8.8;6",
    "6.3;0.3;0.34;1.6;0.049;14;132;0.994;3.3;0.49;9.5;6",
    "8.1;0.28;0.4;6.9;0.05;30;97;0.9951;3.26;0.44;10.1;5",
]


def _write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_snake_case():
    assert snake_case("Total day minutes") == "total_day_minutes"
    assert snake_case("pH") == "ph"
    assert snake_case('"free sulfur dioxide"') == "free_sulfur_dioxide"


def test_outputs_never_replace_existing_data(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from tablewise.session import write_table

    target = os.path.join(scratch, "kept")
    write_table(spark.range(3), target)
    with pytest.raises(AnalysisException):
        write_table(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3
    raw = os.path.join(scratch, "raw2")
    os.makedirs(raw)
    lines = _write(raw, "ratings.dat", ["1,2,7"])
    tables = os.path.join(scratch, "tables2")
    import_files(spark, tables, ratings=lines)
    with pytest.raises(AnalysisException):
        import_files(spark, tables, ratings=lines)
