"""Spanish notification templates and the push message payload."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomcast.functions.numbers import format_plain_decimal


class SeverityTier(NamedTuple):
    """Severity label and notification text for forecasts of at least ``floor`` degrees."""

    floor: float
    severity: str
    title: str
    advice: str


# Ordered by descending temperature. The apps display the titles verbatim.
SEVERITY_TIERS = (
    SeverityTier(
        32.0,
        "very_high",
        "Alerta de calor",
        "Ventila cuanto antes o usa el aire acondicionado.",
    ),
    SeverityTier(
        28.0,
        "high",
        "Temperatura alta proxima",
        "Baja las persianas o prende un ventilador.",
    ),
    SeverityTier(
        float("-inf"),
        "pleasant",
        "Pronostico de temperatura",
        "Abre las ventanas un rato.",
    ),
)

# Fallbacks for when no text is generated. The notifier that resolves owners uses the unaccented one.
FALLBACK_BODY = (
    "En 6 horas la temperatura llegará a %s°C. Considera ventilar el espacio."
)
UNACCENTED_BODY = (
    "En 6 horas la temperatura llegara a %s°C. Considera ventilar el espacio."
)

PROMPT_TEMPLATE = (
    "Redacta en español un aviso para el teléfono de quien vive en esta casa.\n"
    "El sensor %s prevé %s°C en el interior dentro de 6 horas%s, con una sensación de %s°C.\n"
    "Consejo que debe transmitir: %s\n"
    "Escribe como mucho dos frases y treinta palabras, con trato cercano y una acción concreta. "
    "Entrega únicamente el aviso, en texto llano."
)

# Delivery options that the mobile apps expect on every push message.
ANDROID_PRIORITY = "high"
ANDROID_CHANNEL = "temperature_alerts"
SOUND = "default"
APNS_BADGE = 1

PUSH_MESSAGE_SCHEMA = """
    token STRING,
    notification STRUCT<title: STRING, body: STRING>,
    data MAP<STRING, STRING>,
    android STRUCT<priority: STRING, notification: STRUCT<sound: STRING, channelId: STRING>>,
    apns STRUCT<payload: STRUCT<aps: STRUCT<sound: STRING, badge: INT>>>"""


def severity(temp: Column) -> Column:
    """Classify a forecast temperature as ``very_high``, ``high`` or ``pleasant``."""
    return _get_tier_field(temp, "severity")


def title(temp: Column) -> Column:
    """Return the notification title for a forecast temperature."""
    return _get_tier_field(temp, "title")


def advice(temp: Column) -> Column:
    """Return the recommended action for a forecast temperature."""
    return _get_tier_field(temp, "advice")


def fallback_text(temp: Column, template: str = FALLBACK_BODY) -> Column:
    """Format the fallback body used when no generated text is available."""
    return F.format_string(template, format_plain_decimal(temp))


def advice_text(temp: Column, local_time: Column) -> Column:
    """Build a two-sentence body in the prompt's requested style: the forecast, then the advice."""
    time_phrase = F.coalesce(
        F.concat(F.lit("Hacia las "), local_time), F.lit("En unas horas")
    )
    return F.format_string(
        "%s tu casa estará a %s°C. %s",
        time_phrase,
        format_plain_decimal(temp),
        advice(temp),
    )


def is_too_long(text: Column) -> Column:
    """Return whether the text exceeds the prompt's 30-word limit."""
    return F.regexp_count(text, F.lit(r"\S+")) > 30


def build_prompt(
    device_id: Column,
    temp: Column,
    feels_like: Column,
    local_time: Column,
    template: str = PROMPT_TEMPLATE,
) -> Column:
    """Build the text generation prompt, omitting the local time if it is null."""
    time_phrase = F.coalesce(
        F.concat(F.lit(" (hacia las "), local_time, F.lit(")")), F.lit("")
    )
    return F.format_string(
        template,
        device_id,
        format_plain_decimal(temp),
        time_phrase,
        format_plain_decimal(feels_like),
        advice(temp),
    )


def build_push_message() -> Column:
    """Build the nested payload that the push service expects from a notification row."""
    sound = F.lit(SOUND)
    return _struct(
        token=F.col("push_token"),
        notification=_struct(
            title=F.col("notification_title"), body=F.col("notification_body")
        ),
        data=_struct(
            predicted_temp=format_plain_decimal(F.col("predicted_temp")),
            feels_like=format_plain_decimal(F.col("feels_like")),
            forecast_for=F.col("forecast_for"),
            device_id=F.col("device_id"),
        ),
        android=_struct(
            priority=F.lit(ANDROID_PRIORITY),
            notification=_struct(sound=sound, channelId=F.lit(ANDROID_CHANNEL)),
        ),
        apns=_struct(
            payload=_struct(aps=_struct(sound=sound, badge=F.lit(APNS_BADGE)))
        ),
    )


def _get_tier_field(temp: Column, field: str) -> Column:
    return F.coalesce(
        *(F.when(temp >= tier.floor, getattr(tier, field)) for tier in SEVERITY_TIERS)
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
