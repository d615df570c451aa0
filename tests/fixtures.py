"""Small input tables built by the tests, written as a source folder of Parquet tables.

Every row here, names and amounts included, is made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from civicstat.schemas import TABLES


def write_tables(spark, folder: str, **tables) -> str:
    """Write each given DataFrame (any subset of columns) as ``<name>.parquet`` under the full schema."""
    for name, df in tables.items():
        schema = TABLES[name]
        full = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in schema.fields])
        full.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def sample_runoff_votes(spark):
    rows = [
        (2, 13, "SP", "ÁGATA", 60), (2, 13, "SP", "ÁGATA", 40), (2, 22, "SP", "JOÃO", 120),
        (2, 13, "BA", "ÁGATA", 90), (2, 22, "BA", "JOÃO", 30), (2, 13, "AC", "ÁGATA", 10),
        (2, 22, "AC", "JOÃO", 30), (2, 13, "ZZ", "ÁGATA", 5), (1, 13, "SP", "ÁGATA", 999),
        (2, 95, "SP", "BRANCO", 7),
    ]
    return spark.createDataFrame(rows, "NR_TURNO long, NR_VOTAVEL long, SG_UF string, NM_VOTAVEL string, "
                                       "QT_VOTOS long")


def sample_state_payments(spark):
    rows = [("SP", 600.50), ("SP", 399.50), ("BA", 1200.00), ("AC", 150.25), ("RR", 50.00)]
    return spark.createDataFrame(rows, "uf string, valor_parcela double")


def sample_precinct_counts(spark):
    rows = [(k, 10 * k + m, 4 * k + (7 * k % 11) + m) for k in range(1, 41) for m in (1, 2)]
    return spark.createDataFrame(rows, "cisp long, roubo_veiculo long, recuperacao_veiculos long")
