"""Match analytics: cleansing, team and tournament records, form and upsets."""
