"""DuckDB SQL stating the validity of registrations."""

from __future__ import annotations

from graphload.operators.clean_sql import clean_users_sql

REGISTRATION_HISTORY_SQL = (
    f"WITH u AS ({clean_users_sql()} UNION ALL {clean_users_sql('user_updates')}), "
    "w AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY from_user, reg_time "
    "ORDER BY os DESC, dev_type DESC, no_h2h DESC, no_tl DESC) = 1) "
    "SELECT from_user, reg_time AS valid_from, lead(reg_time) OVER (PARTITION BY from_user ORDER BY reg_time) AS valid_to, "
    "os, dev_type, no_h2h, no_tl FROM w"
)
