SELECT region_name,
       avg(predicted_risk) FILTER (crop_year = 1996) AS y1996,
       avg(predicted_risk) FILTER (crop_year = 1997) AS y1997,
       avg(predicted_risk) FILTER (crop_year = 1998) AS y1998,
       avg(predicted_risk) FILTER (crop_year = 1999) AS y1999,
       avg(predicted_risk) FILTER (crop_year = 2000) AS y2000,
       avg(predicted_risk) FILTER (crop_year = 2001) AS y2001,
       avg(predicted_risk) FILTER (crop_year = 2002) AS y2002,
       avg(predicted_risk) FILTER (crop_year = 2004) AS y2004,
       avg(predicted_risk) FILTER (crop_year = 2005) AS y2005,
       avg(predicted_risk) FILTER (crop_year = 2006) AS y2006,
       avg(predicted_risk) FILTER (crop_year = 2007) AS y2007,
       avg(predicted_risk) FILTER (crop_year = 2008) AS y2008,
       avg(predicted_risk) FILTER (crop_year = 2009) AS y2009,
       avg(predicted_risk) FILTER (crop_year = 2010) AS y2010,
       avg(predicted_risk) FILTER (crop_year = 2011) AS y2011,
       avg(predicted_risk) FILTER (crop_year = 2012) AS y2012,
       avg(predicted_risk) FILTER (crop_year = 2013) AS y2013,
       avg(predicted_risk) FILTER (crop_year = 2014) AS y2014,
       avg(predicted_risk) FILTER (crop_year = 2015) AS y2015,
       avg(predicted_risk) FILTER (crop_year = 2016) AS y2016,
       avg(predicted_risk) FILTER (crop_year = 2017) AS y2017,
       avg(predicted_risk) FILTER (crop_year = 2018) AS y2018,
       avg(predicted_risk) FILTER (crop_year = 2019) AS y2019,
       avg(predicted_risk) FILTER (crop_year = 2020) AS y2020,
       avg(predicted_risk) FILTER (crop_year = 2021) AS y2021,
       avg(predicted_risk) FILTER (crop_year = 2022) AS y2022,
       avg(predicted_risk) FILTER (crop_year = 2003 OR crop_year NOT BETWEEN 1996 AND 2022) AS other_years
FROM ({score_history})
GROUP BY region_name
