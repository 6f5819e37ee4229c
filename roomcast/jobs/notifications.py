"""Jobs that turn alerts into push messages and audit records, and pipelines that end with them.

A notification counts as sent once it is in the push outbox, which a delivery service consumes.
All messages in a run share one send date, so repartitioning by date would skew them into a single
task. Instead, each task writes the messages it rendered.
"""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.execution import cached
from roomcast.functions.json_values import encode_json
from roomcast.functions.times import from_micros
from roomcast.functions.wording import build_push_message
from roomcast.jobs.alerts import check_fresh_forecasts, read_cursor, store_cursor
from roomcast.jobs.forecasts import replace_forecasts, train_forecasters
from roomcast.jobs.hourly import publish_hourly_view
from roomcast.operators.alerts import to_deliveries
from roomcast.operators.notifications import (
    TextGenerator,
    build_notifications,
    filter_valid_alerts,
)
from roomcast.operators.series import series_from_hourly
from roomcast.sources.day_table import Batch
from roomcast.sources.warehouse import (
    ALERT_OUTBOX,
    EXPIRED_ALERTS,
    FORECASTS,
    NOTIFICATION_LOG,
    NOTIFIER_CURSOR,
    PUSH_OUTBOX,
    Warehouse,
)

# The forecast horizon is six hours, so the last run sent or expired every alert older than this.
_OUTBOX_LOOKBACK = timedelta(days=1)


class NotificationResult(NamedTuple):
    """The alerts published by one run and the notifications logged for them."""

    alerts: DataFrame
    sent: DataFrame


def send_notifications(
    notifications: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    batch: Batch | None = None,
) -> DataFrame:
    """Write notifications to the push outbox and audit log, and return the new log rows.

    The log is copied from the stored outbox rows, so the two stay consistent even if a retry
    generates different text. Retries must use the same ``as_of``.
    """
    outbox = warehouse[PUSH_OUTBOX]
    audit_log = warehouse[NOTIFICATION_LOG]
    outbox_load = outbox.append(
        _to_push_messages(notifications, as_of), batch, key=["message_id"], as_is=True
    )
    audit_load = audit_log.append(
        outbox.read_loads(outbox_load).drop("message"), batch, as_is=True
    )
    return audit_log.read_loads(audit_load)


def notify_from_outbox(
    users: DataFrame,
    devices: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    text_generator: TextGenerator | None = None,
) -> None:
    """Send notifications for published, unsent alerts whose forecast time has not passed.

    This replaces a message broker between the alert checks and the notifier. It resumes from its
    last run, however old, and records alerts that expired unsent in ``expired_alerts``.
    """
    last_run = read_cursor(warehouse, NOTIFIER_CURSOR)
    since = last_run - _OUTBOX_LOOKBACK if last_run else from_micros(0)
    published_alerts = (
        warehouse[ALERT_OUTBOX].read().where(F.col("published_at") >= since)
    )
    outbox = warehouse[PUSH_OUTBOX]
    audit_log = warehouse[NOTIFICATION_LOG]

    unsent_alerts = published_alerts.join(
        outbox.read_since(since), "message_id", "left_anti"
    )
    is_active = F.col("forecast_for") >= as_of
    with cached(unsent_alerts.dropDuplicates(["message_id"])) as unsent_alerts:
        warehouse[EXPIRED_ALERTS].append_new(
            unsent_alerts.where(~is_active), ["message_id"]
        )
        valid_alerts = filter_valid_alerts(
            to_deliveries(unsent_alerts.where(is_active))
        )
        notifications = build_notifications(
            valid_alerts, users, devices, resolve_owner=True, generate=text_generator
        )
        outbox.append(_to_push_messages(notifications, as_of), as_is=True)
    unlogged_messages = outbox.read_since(since).join(
        audit_log.read_since(since), "message_id", "left_anti"
    )
    audit_log.append(unlogged_messages.drop("message"))
    store_cursor(warehouse, as_of, as_of, NOTIFIER_CURSOR)


def _to_push_messages(notifications: DataFrame, sent_at: datetime) -> DataFrame:
    new_columns = {
        "sent_at": F.lit(sent_at),
        "message": encode_json(build_push_message()),
    }
    return notifications.drop("published_at").withColumns(new_columns)


def forecasts_to_notifications(
    forecasts: DataFrame,
    users: DataFrame,
    devices: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    text_generator: TextGenerator | None = None,
) -> NotificationResult:
    """Publish first-breach alerts, consume them as messages, and notify each device's owner."""
    published_alerts = check_fresh_forecasts(forecasts, warehouse, as_of)
    valid_alerts = filter_valid_alerts(to_deliveries(published_alerts))
    notifications = build_notifications(
        valid_alerts, users, devices, resolve_owner=True, generate=text_generator
    )
    return NotificationResult(
        published_alerts, send_notifications(notifications, warehouse, as_of)
    )


def readings_to_notifications(
    readings: DataFrame,
    weather: DataFrame,
    users: DataFrame,
    devices: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    text_generator: TextGenerator | None = None,
) -> NotificationResult:
    """Publish the hourly view, train, forecast, alert and notify, stopping at the first failure."""
    hourly_view = publish_hourly_view(readings, weather, as_of)
    train_forecasters(series_from_hourly(hourly_view, as_of), warehouse)
    replace_forecasts(warehouse, as_of)
    forecasts = warehouse[FORECASTS].read()
    return forecasts_to_notifications(
        forecasts, users, devices, warehouse, as_of, text_generator
    )
