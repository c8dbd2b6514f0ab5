"""Column names and labels shared by input records, published tables and dashboards."""

RAW_FIELDS = (
    "event_time",
    "service_class",
    "subscriber",
    "offer",
    "price",
    "result_code",
    "msg",
    "short_code",
    "params",
)
EVENT_COLUMNS = (*RAW_FIELDS, "event_type", "offer_name", "error_description")

# Platform messages that identify a usage check and a completed purchase.
CONSULTATION_MESSAGE = "Suivi conso"
SUCCESS_MESSAGE = "success"

# Values of event_type.
CONSULTATION_EVENT = "consultation"
SUCCESS_EVENT = "transaction_success"
FAILURE_EVENT = "transaction_failed"
UNKNOWN_EVENT = "unknown"
TRANSACTION_EVENT_TYPES = (SUCCESS_EVENT, FAILURE_EVENT)
FAILURE_EVENT_TYPES = (FAILURE_EVENT,)

# Values of period_type: training data, a known incident, and the holdout period after the cutoff.
CALIBRATION = "calibration"
KNOWN_INCIDENT = "validation_retrospective"
BLIND_TEST = "test_aveugle"

# Values of cause_status: an expected business rejection, a technical fault, and an unverified cause.
BUSINESS_CAUSE = "metier_stable"
TECHNICAL_CAUSE = "technique_ponctuelle"
UNVERIFIED_CAUSE = "a_verifier"

# Values of alert_type.
REVENUE_ALERT = "ca"
FAILURE_RATE_ALERT = "taux_echec"
COMBINED_ALERT = "ca_et_taux_echec"

# Fallback messages for a missing lookup entry or a missing cause.
UNDOCUMENTED_CODE_TEMPLATE = "Code non documente (%s)"
NO_FAILURE_MESSAGE = "aucun echec identifie sur ce creneau"
UNLISTED_CAUSE_MESSAGE = "Cause non repertoriee dans la classification de reference - statut incertain, a valider."

# The half-hourly time series to forecast.
SERIES = ("revenue", "transactions", "failure_rate")
