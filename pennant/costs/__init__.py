"""Analytics over cloud billing line items.

Each line has `usage_date`, `service`, `usage_type`, `amount` and the tags `app`, `env`, `owner` and
`costcenter`. Duplicate lines are separate charges, credits are negative, and a null amount counts as 0.
String comparisons are exact. Lines are aggregated before ranking or computing running totals, so a
window partition has one row per day or group regardless of how many lines an app has.
"""
