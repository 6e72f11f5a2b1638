"""Column names shared by the sales tables."""

# The eight dimensions that identify one series: product (package size,
# material, brand, category) sold to one customer (corporate entity > banner >
# regional > partner).
DIMENSIONS = [
    "package_size_name",
    "material_id",
    "brand",
    "prod_category",
    "corporate_entity",
    "banner",
    "regional",
    "partner",
]

MATERIAL_ENTITY = ["material_id", "corporate_entity"]

WEEK = "week_date"
UNITS = "units_sold"
LOADED_AT = "loaded_at"

# Week columns of the wide extract are named wk_YYYY_MM_DD.
WEEK_COLUMN_PREFIX = "wk_"
