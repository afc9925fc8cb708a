-- Every quote, once for each country that its label stands for.
SELECT *, unnest(CASE label
    WHEN '사우디' THEN ['사우디아라비아']
    WHEN '위안화' THEN ['중국']
    WHEN '덴마아크' THEN ['덴마크']
    WHEN '말레이지아' THEN ['말레이시아']
    WHEN '유로' THEN ['네덜란드', '스페인', '독일', '아일랜드', '포르투갈', '이탈리아', '프랑스', '오스트리아', '룩셈부르크']
    ELSE [label] END) AS country
FROM {{listed_quotes}}
