SELECT * EXCLUDE (action_str) FROM {{action_sequence_strings}}
