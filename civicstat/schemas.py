"""Declared schemas of the input tables, so no job depends on inference."""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, TS, B = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType(), T.BinaryType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


BENEFIT_PAYMENTS = _struct(
    ("mes_competencia", S), ("mes_referencia", S), ("uf", S),
    ("codigo_municipio_siafi", L), ("nome_municipio", S), ("cpf_favorecido", S),
    ("nis_favorecido", S), ("nome_favorecido", S), ("valor_parcela", D),
)

VOTE_TALLIES = _struct(
    ("DT_GERACAO", TS), ("ANO_ELEICAO", L), ("NR_TURNO", L), ("SG_UF", S),
    ("CD_MUNICIPIO", L), ("NM_MUNICIPIO", S), ("NR_ZONA", L), ("NR_SECAO", L),
    ("NR_VOTAVEL", L), ("NM_VOTAVEL", S), ("QT_VOTOS", L),
)

PRECINCT_MONTHLY = _struct(
    ("cisp", L), ("mes", L), ("ano", L), ("mes_ano", S), ("aisp", L), ("risp", L),
    ("munic", S), ("mcirc", L), ("regiao", S), ("hom_doloso", L),
    ("roubo_transeunte", L), ("roubo_veiculo", L), ("roubo_carga", L),
    ("furto_veiculos", L), ("recuperacao_veiculos", L), ("registro_ocorrencias", L),
    ("fase", L), ("atualizado_em", TS),
)

SOURCE_FILES = _struct(
    ("file_id", L), ("dataset", S), ("url", S), ("format", S), ("separator", S),
    ("charset", S), ("published_at", TS),
)

RAW_CSV_LINES = _struct(("file_id", L), ("line_no", L), ("line", B))

MUNICIPALITIES = _struct(("cd_municipio", L), ("nm_municipio", S), ("sg_uf", S))

MUNICIPALITY_POPULATION = _struct(("cd_municipio", L), ("populacao", L))

CANDIDATES = _struct(
    ("SQ_CANDIDATO", L), ("ANO_ELEICAO", L), ("DS_CARGO", S), ("NR_VOTAVEL", L),
    ("NM_CANDIDATO", S), ("NM_VOTAVEL", S), ("SG_PARTIDO", S),
)

TABLES: dict[str, T.StructType] = {
    "benefit_payments": BENEFIT_PAYMENTS,
    "vote_tallies": VOTE_TALLIES,
    "precinct_monthly": PRECINCT_MONTHLY,
    "source_files": SOURCE_FILES,
    "raw_csv_lines": RAW_CSV_LINES,
    "municipalities": MUNICIPALITIES,
    "municipality_population": MUNICIPALITY_POPULATION,
    "candidates": CANDIDATES,
}

# Layout of the published precinct csv files: 13 fields in this order.
INCIDENT_LINE = _struct(
    ("cisp", L), ("mes", L), ("ano", L), ("mes_ano", S), ("aisp", L), ("risp", L),
    ("munic", S), ("mcirc", L), ("regiao", S), ("roubo_veiculo", L),
    ("recuperacao_veiculos", L), ("furto_veiculos", L), ("fase", L),
)

# Layout of the published payment csv files: the nine payment columns in order.
PAYMENT_LINE = BENEFIT_PAYMENTS

# Layout of the published vote csv files: nine fields in this order.
VOTE_LINE = _struct(
    ("NR_TURNO", L), ("SG_UF", S), ("CD_MUNICIPIO", L), ("NM_MUNICIPIO", S),
    ("NR_ZONA", L), ("NR_SECAO", L), ("NR_VOTAVEL", L), ("NM_VOTAVEL", S),
    ("QT_VOTOS", L),
)
