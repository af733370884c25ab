"""Readers for raw report exports: pick the newest file, read it, normalise
the headers and conform the columns to the staging schema.

The file listing is a ``binaryFile`` scan that reads only paths and
modification times; the chosen CSV is read by Spark's CSV source with every
column as text, and dates are parsed with explicit formats.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.functions.dates import DAY_FIRST_FORMATS
from carepath.functions.text import clean_key

# Timestamp formats tried in order for the dated columns of CSV exports.
EXPORT_TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd",
    "dd/MM/yyyy HH:mm:ss",
) + DAY_FIRST_FORMATS


@dataclass(frozen=True)
class ExportSpec:
    """File name pattern, header mapping and staging columns of one export."""

    prefix: str
    suffix: str
    renames: Mapping[str, str]
    columns: Sequence[tuple[str, str]]
    map_dash: bool = True
    map_slash: bool = False


# Raw header (after normalisation) to staging column, per export.
_CT_RENAMES = {
    "ctractivityinstanceser": "activity_instance_id",
    "appointmentstatus": "appointment_status",
    "primaryoncologist": "oncologist",
    "activityname": "activity_name",
    "resourcename": "resource_name",
    "nhsnumber": "nhs_number",
    "pasnumber": "pas_number",
}

EXPORTS = {
    "referral_extract": ExportSpec(
        "RT_Referral", ".csv",
        {"patientid": "r_number", "dateregistered": "rt_referral_date", "primaryoncologist": "oncologist",
         "nhsnumber": "nhs_number", "pasnumber": "pas_number", "activityname": "activity_name",
         "diagnosisicd10": "diagnosis_icd10"},
        [("r_number", "string"), ("nhs_number", "string"), ("rt_referral_date", "timestamp_ntz"),
         ("oncologist", "string"), ("activity_name", "string"), ("diagnosis_icd10", "string")],
    ),
    "booking_extract": ExportSpec(
        "RT_Booking", ".csv",
        {"ctractivityinstanceser": "activity_instance_id", "patientid": "r_number",
         "bookingsdue": "booking_due_date", "primaryoncologist": "oncologist",
         "appointmentstatus": "booking_status", "nhsnumber": "nhs_number", "pasnumber": "pas_number",
         "bookedby": "booked_by", "activityname": "activity_name",
         "activityenddatetime": "booking_completed_date"},
        [("activity_instance_id", "string"), ("r_number", "string"), ("nhs_number", "string"),
         ("booking_due_date", "timestamp_ntz"), ("oncologist", "string"), ("booking_status", "string"),
         ("pas_number", "string"), ("booked_by", "string"), ("activity_name", "string"),
         ("diagnosis_icd10", "string"), ("booking_completed_date", "timestamp_ntz")],
    ),
    "ecad_extract": ExportSpec(
        "RT_ECAD", ".csv",
        {"ctractivityinstanceser": "activity_instance_id", "patientid": "r_number",
         "primaryoncologist": "oncologist", "nhsnumber": "nhs_number", "pasnumber": "pas_number",
         "appointmentstatus": "appointment_status"},
        [("activity_instance_id", "string"), ("r_number", "string"), ("ecad", "timestamp_ntz"),
         ("oncologist", "string"), ("nhs_number", "string"), ("pas_number", "string"),
         ("diagnosis_icd10", "string"), ("appointment_status", "string")],
    ),
    "ct_extract": ExportSpec(
        "RT_CT", ".csv", _CT_RENAMES,
        [("activity_instance_id", "string"), ("r_number", "string"), ("ct_date", "timestamp_ntz"),
         ("appointment_status", "string"), ("oncologist", "string"), ("activity_name", "string"),
         ("resource_name", "string"), ("nhs_number", "string"), ("pas_number", "string")],
    ),
    "treatment_extract": ExportSpec(
        "RT_Treat", ".csv",
        {**_CT_RENAMES, "activityname": "treat_activity_name", "activitynote": "activity_note"},
        [("activity_instance_id", "string"), ("r_number", "string"), ("first_treat_date", "timestamp_ntz"),
         ("appointment_status", "string"), ("oncologist", "string"), ("treat_activity_name", "string"),
         ("resource_name", "string"), ("nhs_number", "string"), ("pas_number", "string"),
         ("activity_note", "string")],
    ),
    "machine_extract": ExportSpec(
        "", ".csv",
        {"ctractivityinstanceser": "activity_instance_id", "appointmentdatetime": "appt_start",
         "scheduledendtime": "appt_end", "activityname": "activity_name", "resourcename": "machine",
         "patientid": "r_number", "appointmentstatus": "appointment_status"},
        [("activity_instance_id", "string"), ("machine", "string"), ("appt_start", "timestamp_ntz"),
         ("appt_end", "timestamp_ntz"), ("activity_name", "string"), ("r_number", "string"),
         ("appointment_status", "string")],
    ),
    "intake_extract": ExportSpec(
        "oncology_intake", ".csv",
        {"clin_/_med": "clinic_type", "new_clinic_date": "clinic_date", "date_recieved": "date_received",
         "tumour_site": "speciality_referred", "id": "source_id", "name": "patient_name"},
        [("source_id", "bigint"), ("nhs_number", "string"), ("r_number", "string"), ("patient_name", "string"),
         ("speciality_referred", "string"), ("oncologist", "string"), ("referral_source", "string"),
         ("date_referred", "string"), ("date_received", "string"), ("date_triaged", "string"),
         ("clinic_date", "string"), ("delay_reason", "string"), ("created", "timestamp_ntz"),
         ("modified", "timestamp_ntz"), ("clinic_type", "string"), ("no_opa", "string")],
        map_dash=False,
    ),
}


_CLINIC_RENAMES = {
    "pas_no": "pas_number",
    "patient_identifier_(dist_no)": "pas_number",
    "ref_consultant_full_name": "ref_consultant",
    "ref_to_national_specialty_code_&_name": "ref_to_national_code",
    "ref_to_local_specialty_code_&_name": "ref_to_local_code",
    "consultant_full_name": "consultant",
    "appointment_attended_indicator": "appointment_attended",
    "appointment_attendance_status_desc": "appointment_attendance_status",
}
_CLINIC_COLUMNS = [(c, "string") for c in (
    "pas_number", "nhs_number", "surname", "booking_date", "appointment_date", "ref_consultant", "ref_to_national_code",
    "ref_to_local_code", "consultant", "clinic_code", "appointment_attended", "appointment_attendance_status",
)]
#: Clinic exports have no staging table of their own; their dates are read day first when they are appended.
CLINIC_CSV = ExportSpec("Onc_Clinic", ".csv", _CLINIC_RENAMES, _CLINIC_COLUMNS, map_dash=False)
CLINIC_WORKBOOK = ExportSpec("Clinic_Routine", ".xlsx", _CLINIC_RENAMES, _CLINIC_COLUMNS, map_dash=False, map_slash=True)


def normalize_header(name: str, map_dash: bool = True, map_slash: bool = False) -> str:
    """Drop a byte-order mark, trim, lower-case and join words with '_'."""
    out = name.replace("﻿", "").strip().lower().replace(" ", "_")
    if map_dash:
        out = out.replace("-", "_")
    if map_slash:
        out = out.replace("/", "_")
    return out


def normalize_headers(df: DataFrame, map_dash: bool = True, map_slash: bool = False) -> DataFrame:
    return df.toDF(*[normalize_header(c, map_dash, map_slash) for c in df.columns])


def parse_export_timestamp(c, formats=EXPORT_TIMESTAMP_FORMATS):
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)).cast("timestamp_ntz") for f in formats])


def as_type(c: Column, dtype: str) -> Column:
    """A cell of an export as a staging value; NULL where it can't be read."""
    if dtype == "timestamp_ntz":
        return parse_export_timestamp(c)
    return c if dtype == "string" else c.try_cast(dtype)


def conform(df: DataFrame, renames: Mapping[str, str], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Rename, add missing columns as NULL, drop the rest and cast to the schema."""
    df = df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})
    cells = {name: F.col(name) if name in df.columns else F.lit(None).cast("string") for name, _ in columns}
    return df.select(*[as_type(cells[name], dtype).alias(name) for name, dtype in columns])


def newest_file(
    spark: SparkSession, folder: str, prefix: str, suffix: str, required: bool = True
) -> str | None:
    """Path of the newest export under ``folder`` whose name starts with
    ``prefix`` and ends with ``suffix`` (latest modification, then path).

    An export is a file, or a folder of that name with its parts."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime")
    )
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    parent = F.regexp_extract(F.col("path"), r"([^/]+)/[^/]+$", 1)
    is_part = parent.startswith(prefix) & parent.endswith(suffix) & name.endswith(suffix)
    matches = (name.startswith(prefix) & name.endswith(suffix)) | is_part
    export = F.when(is_part, F.regexp_replace("path", "/[^/]+$", "")).otherwise(F.col("path"))
    best = listing.filter(matches).withColumn("path", export).orderBy(F.desc("modificationTime"), F.desc("path")).limit(1).collect()
    if not best:
        if required:
            raise FileNotFoundError(f"no {prefix}*{suffix} export in {folder}")
        return None
    return best[0]["path"]


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """A headered UTF-8 CSV export with every column as text."""
    return (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("inferSchema", "false")
        .csv(path)
    )


def stored_records(lines: DataFrame, spec: ExportSpec) -> DataFrame:
    """Records of export files that are stored line by line, as text under the staging names.

    ``lines`` has ``file_id``, ``line_no`` and ``line``, the first line of each file
    being its header.  Files differ in the order of their columns, so each record
    is matched to the header of its own file, all files in one pass.  Cells that a
    record or a header lacks are NULL.  All other columns of ``lines`` stay.
    """
    commas = F.length("line") - F.length(F.replace("line", F.lit(",")))
    header = F.col("line_no") == 1
    width = (lines.filter(header).agg(F.max(commas)).first()[0] or 0) + 1
    cells = F.from_csv("line", ", ".join(f"c{i} string" for i in range(width)), {"escape": '"'})
    split = lines.withColumn("cells", cells).withColumn("cells", F.array(*[F.col(f"cells.c{i}") for i in range(width)]))
    names = F.transform("cells", lambda c: _staging_name(c, spec))
    headers = split.filter(header).select("file_id", names.alias("names"))
    records = split.filter(~header).join(headers, "file_id")
    out = [F.get("cells", (F.array_position("names", F.lit(name)) - 1).cast("int")).alias(name) for name, _ in spec.columns]
    return records.select(*[c for c in lines.columns if c not in ("line", "line_no")], *out)


def _staging_name(header: Column, spec: ExportSpec) -> Column:
    """The staging column that a raw header stands for; see :func:`normalize_header`."""
    name = F.replace(F.lower(clean_key(F.replace(header, F.lit("\ufeff")))), F.lit(" "), F.lit("_"))
    for sign, mapped in (("-", spec.map_dash), ("/", spec.map_slash)):
        name = F.replace(name, F.lit(sign), F.lit("_")) if mapped else name
    renames = F.create_map(*[F.lit(x) for pair in spec.renames.items() for x in pair])
    return F.coalesce(F.try_element_at(renames, name), name)


def read_feed_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The newest export of one feed, with staging column names and types."""
    spec = EXPORTS[table]
    path = newest_file(spark, folder, spec.prefix, spec.suffix)
    raw = normalize_headers(read_csv_export(spark, path), spec.map_dash, spec.map_slash)
    return conform(raw, spec.renames, spec.columns)


def export_schema(table: str) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"{n} {t}" for n, t in EXPORTS[table].columns))
