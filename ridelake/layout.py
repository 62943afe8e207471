"""Directory layout of a lake, relative to its root. Other loaders and dashboards rely on these paths."""

RAW_LAYER = "raw"
CURATED_LAYER = "processed"
MART_LAYER = "output"

# Load log locations: a single JSON document, and the JSON Lines directory that this library appends to.
LOG_DOCUMENT = "metadata/ingesta_log.json"
LOG_FOLDER = "metadata/load_log"
