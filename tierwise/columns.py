"""Column names shared across operators."""

# Events.
USER = "user_id"
EVENT_TIME = "event_timestamp"
RECEIVED_AT = "received_at"

# Sessions.
DATE = "date"
START = "session_start_timestamp"
END = "session_end_timestamp"
HOURS = "session_active_time"
TIER = "cohort_status"

# Per-user running totals, including the current session.
CUMULATIVE_SESSIONS = "sessions_so_far"
CUMULATIVE_HOURS = "hours_so_far"
RECENT_SESSIONS = "recent_sessions"

# CSV files and the published session table use a shorter name for the user ID.
PUBLISHED_USER = "user"
