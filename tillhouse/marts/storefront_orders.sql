-- uses: storefront_states
SELECT * EXCLUDE (closed_at) FROM storefront_states WHERE isinf(closed_at)
