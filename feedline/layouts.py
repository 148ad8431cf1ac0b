"""Record layouts: the fixed, positional shape of each delimited record.

A layout names the fields in payload order, says which of them are integers,
which separator splits a line, whether double quotes are removed before
splitting, and how an empty integer field is typed. Approvals and guests are
two layouts of the same parsing transform (see ``operators.records``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Approval record fields, in payload order (32 fields).
APPROVAL_COLUMNS = (
    "dispositif",
    "type_structure",
    "annee_agrement",
    "type_organisme",
    "designation",
    "sigle",
    "activite",
    "localisation",
    "debut_agrement",
    "fin_agrement",
    "numero_siren",
    "categorie_etablissement",
    "codeape_etablissement",
    "ape_etablissement",
    "code_postal",
    "ville",
    "telephone",
    "url_scanr",
    "commune",
    "unite_urbaine",
    "departement",
    "academie",
    "region",
    "pays",
    "code_commune_fr",
    "code_unite_urbaine_fr",
    "code_departement_fr",
    "code_academie_fr",
    "code_region_fr",
    "codeiso_pays",
    "geolocalisation",
    "typei",
)

# The three approval fields stored as 32-bit integers.
APPROVAL_INT_COLUMNS = ("debut_agrement", "fin_agrement", "numero_siren")

APPROVAL_STRING_COLUMNS = tuple(c for c in APPROVAL_COLUMNS if c not in APPROVAL_INT_COLUMNS)

APPROVAL_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in APPROVAL_INT_COLUMNS else T.StringType(), True)
        for c in APPROVAL_COLUMNS
    ]
)

GUEST_COLUMNS = ("id", "name")
GUEST_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType(), True), T.StructField("name", T.StringType(), True)]
)

# Columns of a topic message, as a Kafka source delivers them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)
TOPIC_POSITION = ("topic", "partition", "offset")

# Rejection reasons, in the order they are tested.
NULL_PAYLOAD = "null_payload"
BAD_JSON = "bad_json"
TOO_FEW_FIELDS = "too_few_fields"
BAD_INT = "bad_int"
REJECT_REASONS = (NULL_PAYLOAD, BAD_JSON, TOO_FEW_FIELDS, BAD_INT)


@dataclass(frozen=True)
class RecordLayout:
    """How one kind of delimited record is split and typed.

    ``empty_int`` is the value an empty integer field takes; ``None`` means an
    empty integer field is malformed (strict typing).
    """

    name: str
    columns: tuple[str, ...]
    int_columns: tuple[str, ...]
    separator: str
    strip_quotes: bool
    payload: str  # "json": payload is a JSON string literal; "raw": UTF-8 text as sent
    empty_int: int | None

    @property
    def min_fields(self) -> int:
        return len(self.columns)

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(c, T.IntegerType() if c in self.int_columns else T.StringType(), True)
                for c in self.columns
            ]
        )


APPROVALS = RecordLayout(
    name="approvals",
    columns=APPROVAL_COLUMNS,
    int_columns=APPROVAL_INT_COLUMNS,
    separator=";",
    strip_quotes=True,
    payload="json",
    empty_int=0,
)

GUESTS = RecordLayout(
    name="guests",
    columns=GUEST_COLUMNS,
    int_columns=("id",),
    separator=",",
    strip_quotes=False,
    payload="raw",
    empty_int=None,
)
