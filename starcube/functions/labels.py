"""Label decoding: codes and flags to the warehouse's Spanish captions.

All decoders are plain ``CASE`` expressions, so they stay inside whole-stage code generation. Text
codes match the way the source system's default collation compares them: case and trailing spaces
are ignored, while leading spaces and accents count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status codes 1-6 and their captions; any other code is 'Desconocido'.
STATUS_LABELS = {
    1: "En proceso",
    2: "Aprobado",
    3: "En espera",
    4: "Rechazado",
    5: "Enviado",
    6: "Cancelado",
}
UNKNOWN_STATUS = "Desconocido"

# Sales channel from the online flag.
CHANNEL_ONLINE, CHANNEL_IN_PERSON = "Internet", "Presencial"

# Production type from the make flag.
MADE, BOUGHT = "Fabricado", "Comprado"

# Product colour captions (English source value, Spanish caption) and the caption for anything else.
COLOR_LABELS = [
    ("Black", "Negro"),
    ("Blue", "Azul"),
    ("Grey", "Gris"),
    ("Red", "Rojo"),
    ("White", "Blanco"),
    ("Yellow", "Amarillo"),
    ("Silver", "Plateado"),
    ("Silver/Black", "Plateado/Negro"),
    ("Multi", "Multicolor"),
]
NO_COLOR = "Sin color definido"

# Size caption when a product has no size.
NO_SIZE = "Producto sin variación de tamaño"

# Contract type from the salaried flag.
SALARIED, NOT_SALARIED = "Asalariado", "No Asalariado"

# Gender captions and the caption for anything else.
GENDER_LABELS = [("M", "Masculino"), ("F", "Femenino")]
NO_GENDER = "No especificado"

# Job title captions and the caption for anything else.
JOB_TITLE_LABELS = [
    ("Sales Representative", "Representante de Ventas"),
    ("North American Sales Manager", "Gerente de Ventas en América del Norte"),
    ("Pacific Sales Manager", "Gerente de Ventas del Pacífico"),
    ("European Sales Manager", "Gerente de Ventas de Europa"),
]
NO_JOB_TITLE = "No aplica"

# Sales territory captions: territory names, territory groups and country codes to country names.
# A value with no caption is kept as read.
TERRITORY_NAME_LABELS = [
    ("Northwest", "Noroeste"),
    ("Northeast", "Noreste"),
    ("Central", "Centro"),
    ("Southwest", "Suroeste"),
    ("Southeast", "Sureste"),
    ("Canada", "Canadá"),
    ("France", "Francia"),
    ("Germany", "Alemania"),
    ("Australia", "Australia"),
    ("United Kingdom", "Reino Unido"),
]
TERRITORY_GROUP_LABELS = [
    ("North America", "América del Norte"),
    ("Europe", "Europa"),
    ("Pacific", "Pacífico"),
]
TERRITORY_COUNTRY_LABELS = [
    ("US", "Estados Unidos"),
    ("CA", "Canadá"),
    ("FR", "Francia"),
    ("DE", "Alemania"),
    ("GB", "Reino Unido"),
    ("AU", "Australia"),
]


def collation_key(col: Column | str) -> Column:
    """The comparison key of a text code: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(F.col(col) if isinstance(col, str) else col))


def decode(col: Column | str, pairs: Iterable[tuple[str, str]], fallback: str | None = None) -> Column:
    """Map a text code to its caption; a miss gives ``fallback``, or the input as read when it is None."""
    c = F.col(col) if isinstance(col, str) else col
    key = collation_key(c)
    expr = None
    for source, caption in pairs:
        cond = key == F.lit(source.lower().rstrip(" "))
        expr = F.when(cond, F.lit(caption)) if expr is None else expr.when(cond, F.lit(caption))
    miss = c if fallback is None else F.lit(fallback)
    return miss if expr is None else expr.otherwise(miss)


def decode_code(col: Column | str, labels: dict[int, str], fallback: str) -> Column:
    """Map an integer code to its caption; any other code, or null, gives ``fallback``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, caption in labels.items():
        expr = F.when(c == code, caption) if expr is None else expr.when(c == code, caption)
    return expr.otherwise(F.lit(fallback))


def flag_label(col: Column | str, yes: str, no: str) -> Column:
    """Two-way label of a boolean flag; false and null both take the ``no`` label."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c, F.lit(yes)).otherwise(F.lit(no))


def blank_default(col: Column | str, label: str) -> Column:
    """The text as read, or ``label`` when it is null, empty or only spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(label)).otherwise(c)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name, spaces kept; null when either part is null."""
    f = F.col(first) if isinstance(first, str) else first
    s = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), s)


def status_label(col: Column | str) -> Column:
    return decode_code(col, STATUS_LABELS, UNKNOWN_STATUS)


def channel_label(online: Column | str) -> Column:
    return flag_label(online, CHANNEL_ONLINE, CHANNEL_IN_PERSON)
