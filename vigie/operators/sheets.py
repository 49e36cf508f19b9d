"""League workbook rows to the wide match table: conform the sheet, spread the officials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.functions.amounts import sheet_amount
from vigie.functions.text import contains_tokens, normalize_name, split_list, squeeze, subject_tokens
from vigie.sources.match_tables import WIDE_COLUMNS

REQUIRED = ("DATE", "LOCAUX", "VISITEURS", "DIVISION", "INDEMNITE", "ARBITRES", "POSTE_ARBITRE", "LIEU", "KM")
SUBJECT = "Maëlis Vorandel"
SUBJECT_LABEL = "VORANDEL Maëlis"


def conform_sheet(sheet: DataFrame) -> DataFrame:
    """Check the required headers, clean every cell, format amounts, drop blank rows."""
    by_name = {c.strip().upper(): c for c in sheet.columns}
    missing = [h for h in REQUIRED if h not in by_name]
    if missing:
        raise ValueError(f"sheet lacks required columns: {', '.join(missing)}")

    def cell(h: str):
        return squeeze(F.coalesce(F.col(f"`{by_name[h]}`").cast("string"), F.lit("")))

    cleaned = sheet.select(*[
        (sheet_amount(cell(h)) if h in ("INDEMNITE", "KM") else cell(h)).alias(h.lower()) for h in REQUIRED
    ])
    return cleaned.filter((F.col("date") != "") | (F.col("locaux") != "") | (F.col("visiteurs") != ""))


def spread_officials(conformed: DataFrame, subject: str = SUBJECT, label: str = SUBJECT_LABEL) -> DataFrame:
    """One wide row per sheet row naming the subject: subject in slot 1, up to four others after."""
    tokens = subject_tokens(subject)
    named = conformed.withColumn("_names", split_list(F.col("arbitres")))
    normalized = named.withColumn("_norm", F.transform(F.col("_names"), normalize_name))
    staged = normalized.withColumn(
        "_at", F.array_position(F.transform(F.col("_norm"), lambda n: contains_tokens(n, tokens)), True)
    ).filter(F.col("_at") > 0)
    others = F.filter(F.col("_names"), lambda n, i: i != F.col("_at") - 1)
    values = {
        "date": F.col("date"),
        "competition": F.col("division"),
        "groupe_sportif_recevant": F.col("locaux"),
        "groupe_sportif_visiteur": F.col("visiteurs"),
        "adresse_salle": F.col("lieu"),
        "arbitre_1_nom": F.lit(label),
        "arbitre_1_indemnite_eur": F.col("indemnite"),
        "arbitre_1_km": F.col("km"),
    }
    for slot in range(2, 6):
        values[f"arbitre_{slot}_nom"] = F.coalesce(F.try_element_at(others, F.lit(slot - 1)), F.lit(""))
    return staged.select(*[values.get(c, F.lit("")).alias(c) for c in WIDE_COLUMNS])
