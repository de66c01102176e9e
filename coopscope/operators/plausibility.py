"""Detect values that parse but are implausible, and values that change between fetches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from coopscope.frames import prepare_for_skew_join
from coopscope.functions.numbers import finite_or_null, is_finite
from coopscope.functions.sql import array, named_columns
from coopscope.operators.cleaning import parse_regencies
from coopscope.schemas import COORDINATES, COUNTS, FEATURES, MEASURES, REGENCY_KEY

# Bounding box of Indonesia, in degrees.
COUNTRY_BOUNDING_BOX = {"latitude": (-11.5, 6.5), "longitude": (94.5, 141.5)}

_HAS_COORDINATES = f"{is_finite('latitude')} AND {is_finite('longitude')} AND (latitude <> 0 OR longitude <> 0)"
_IN_COUNTRY = " AND ".join(
    f"{name} BETWEEN {low} AND {high}"
    for name, (low, high) in COUNTRY_BOUNDING_BOX.items()
)

# Maps each finding to the SQL condition that triggers it. The conditions expect missing values to be null.
PLAUSIBILITY_CHECKS = {
    "missing_measure": " OR ".join(f"{name} IS NULL" for name in MEASURES),
    "negative_measure": f"least({', '.join(MEASURES)}) < 0",
    "fractional_count": " OR ".join(f"{name} <> rint({name})" for name in COUNTS),
    "part_exceeds_total": "greatest(koperasi_nib, koperasi_npwp, koperasi_rat) > jumlah_koperasi",
    "value_without_transactions": "nilai_transaksi > 0 AND volume_transaksi = 0",
    "no_place": f"NOT ({_HAS_COORDINATES})",
    "outside_country": f"{_HAS_COORDINATES} AND NOT ({_IN_COUNTRY})",
}


def find_implausible_rows(regions: DataFrame) -> DataFrame:
    """Return (row_no, province_id, finding) for every failed check on a cleaned province or regency row."""
    features = regions.select(
        "row_no",
        "province_id",
        *named_columns(**{name: finite_or_null(name) for name in FEATURES}),
    )
    findings = array(
        f"if({condition}, '{finding}', NULL)"
        for finding, condition in PLAUSIBILITY_CHECKS.items()
    )
    return features.select(
        "row_no", "province_id", *named_columns(finding=f"explode({findings})")
    ).where("finding IS NOT NULL")


def impute_coordinates(regencies: DataFrame) -> DataFrame:
    """Replace missing or out-of-country coordinates with the mean of the province's valid coordinates.

    `place_source` is 'own', 'province', or 'none' when the province has no valid coordinates and the row is unchanged.
    """
    flagged = regencies.select(
        "*", *named_columns(placed=f"coalesce({_IN_COUNTRY}, false)")
    )
    means = named_columns(**{f"mean_{name}": f"avg({name})" for name in COORDINATES})
    centroids = prepare_for_skew_join(
        flagged.where("placed").groupBy("province_id").agg(*means)
    )
    imputed_columns = {
        name: (
            f"if(placed, {name}, coalesce(mean_{name}, {name}))"
            if name in COORDINATES
            else name
        )
        for name in regencies.columns
    }
    coordinate_source = "CASE WHEN placed THEN 'own' WHEN mean_latitude IS NULL THEN 'none' ELSE 'province' END"
    return flagged.join(centroids, "province_id", "left").select(
        *named_columns(**imputed_columns, place_source=coordinate_source)
    )


def find_revised_regencies(
    raw: DataFrame, province_id_map: Mapping[int, int]
) -> DataFrame:
    """Return regencies whose measures differ between fetches, with the change from the first fetch to the last."""
    snapshot = "struct(fetched_at, row_no, jumlah_koperasi, nilai_transaksi)"
    versions = (
        parse_regencies(raw, province_id_map)
        .groupBy(*REGENCY_KEY, *MEASURES)
        .agg(
            *named_columns(
                fetches="count(*)", first=f"min({snapshot})", last=f"max({snapshot})"
            )
        )
    )
    changes = versions.groupBy(*REGENCY_KEY).agg(
        *named_columns(
            fetch_count="sum(fetches)",
            version_count="count(*)",
            first_row_no="min(first).row_no",
            last_row_no="max(last).row_no",
            koperasi_change="max(last).jumlah_koperasi - min(first).jumlah_koperasi",
            nilai_change="max(last).nilai_transaksi - min(first).nilai_transaksi",
        )
    )
    return changes.where("version_count > 1")
