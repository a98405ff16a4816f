"""Diabetes progression preset: table schemas, features, intake form, bands and scoring rules.

The thresholds and labels are illustrative, not validated clinical guidance.
"""

from slopewise.functions.bands import Band, Bands
from slopewise.operators.forms import Choice, Form, Measurement, ModelScale
from slopewise.operators.least_squares import Design
from slopewise.operators.requests import RequestRules
from slopewise.operators.scoring import ScoringRules
from slopewise.sources.model_store import REGISTRY_COLUMNS
from slopewise.sources.tables import Table

# Labels for the progression score, body mass index, mean arterial pressure and fasting glucose.
RISK_BANDS = Bands(
    (Band("Bajo", 100), Band("Moderado", 175), Band("Alto", 250)), top="Muy Alto"
)
BMI_BANDS = Bands(
    (Band("Bajo peso", 18.5), Band("Peso normal", 25), Band("Sobrepeso", 30)),
    top="Obesidad",
)
PRESSURE_BANDS = Bands(
    (
        Band("Hipotensión", 70),
        Band("Normal", 100, inclusive=True),
        Band("Elevada", 120, inclusive=True),
    ),
    top="Hipertensión",
)
GLUCOSE_BANDS = Bands(
    (Band("Normal", 100), Band("Prediabetes", 126)), top="Rango diabético"
)

# Intake form in clinical units. s1 to s6 are total cholesterol, LDL, HDL, cholesterol/HDL ratio,
# log triglycerides and glucose. On the model scale, each has mean 0 and standard deviation 0.0476.
INTAKE_FORM = Form(
    fields=(
        Measurement("age", low=18, high=80, default=49, mean=48.5, std=13.1),
        Choice("sex", codes={"Mujer": -0.044, "Hombre": 0.051}, default="Mujer"),
        Measurement("bmi", low=15, high=50, default=26.4, mean=26.4, std=4.4),
        Measurement("bp", low=60, high=140, default=95, mean=94.6, std=13.8),
        Measurement("s1", low=100, high=300, default=189, mean=189.1, std=34.6),
        Measurement("s2", low=50, high=250, default=115, mean=115.4, std=30.4),
        Measurement("s3", low=20, high=100, default=50, mean=49.8, std=12.9),
        Measurement("s4", low=1, high=10, default=4.1, mean=4.07, std=1.29),
        Measurement("s5", low=3.5, high=6.5, default=4.6, mean=4.64, std=0.52),
        Measurement("s6", low=60, high=200, default=91, mean=91.3, std=11.5),
    ),
    scale=ModelScale(spread=0.0476, places=5),
    categories={
        "bmi_category": ("bmi", BMI_BANDS),
        "bp_category": ("bp", PRESSURE_BANDS),
        "glucose_category": ("s6", GLUCOSE_BANDS),
    },
)

FEATURES = INTAKE_FORM.names
TARGET = "target"
VARIABLES = (*FEATURES, TARGET)

# The service's valid input range (on the model scale) and rounding precision, and the clamp range for local mode.
REQUEST_RULES = RequestRules(FEATURES, low=-0.2, high=0.2)
SCORING_RULES = ScoringRules(
    REQUEST_RULES, INTAKE_FORM, RISK_BANDS, service_places=2, local_range=(25.0, 346.0)
)

LINEAR_DESIGN = Design(FEATURES, TARGET, degree=1)
CUBIC_DESIGN = Design(FEATURES, TARGET, degree=3)

# Model display names, keyed by polynomial degree.
MODEL_NAMES = {1: "Lineal Múltiple", 2: "Polinomial Grado 2", 3: "Polinomial Grado 3"}

# Most jobs need only the cohort's features and target; a few also need the enrolment clinic and timestamp.
COHORT = Table(
    "cohort", "row_id bigint, " + ", ".join(f"{name} double" for name in VARIABLES)
)
ENROLMENTS = Table(
    "cohort", f"{COHORT.columns}, clinic_id bigint, enrolled_at timestamp"
)
API_REQUESTS = Table(
    "api_requests",
    "request_id bigint, clinic_id bigint, sent_at timestamp, received_at timestamp, body string",
)
INTAKE_FORMS = Table(
    "intake_forms",
    "form_id bigint, patient_id bigint, clinic_id bigint, submitted_at timestamp, received_at timestamp, "
    "age bigint, sex string, bmi double, bp bigint, s1 bigint, s2 bigint, s3 bigint, s4 double, s5 double, s6 bigint",
)
FOLLOW_UPS = Table(
    "follow_ups",
    "follow_up_id bigint, form_id bigint, recorded_at timestamp, target double",
)
SAVED_MODELS = Table("saved_models", REGISTRY_COLUMNS)
CLINICS = Table("clinics", "clinic_id bigint, clinic_name string, district string")
VARIABLE_NOTES = Table(
    "variable_notes", "variable string, description string, unit string"
)
RISK_LEVELS = Table(
    "risk_levels",
    "nivel string, api_text string, local_text string, color string, emoji string",
)
