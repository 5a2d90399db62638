SELECT top_team, bottom_team, bottom_active_team FROM explore_key_findings
