SELECT home_spread, away_spread, best_road_team FROM explore_key_findings
