WITH subject AS (${properties})
${cells}
