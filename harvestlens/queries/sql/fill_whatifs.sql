SELECT * EXCLUDE (status) FROM ({screened_whatifs}) WHERE status = 'ok'
