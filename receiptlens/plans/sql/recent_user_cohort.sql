-- Users created at or after 2020-09-15 12:00 UTC, six calendar months before 2021-03-15 12:00.
SELECT user_id, creation_date FROM reward_users WHERE creation_date >= TIMESTAMPTZ '2020-09-15 12:00:00+00'
