WITH counted AS ${closed_plays}
${window_totals}
